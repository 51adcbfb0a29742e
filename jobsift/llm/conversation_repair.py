"""Repair conversations so that user and assistant turns alternate after an optional system prompt.

Blank and duplicate turns are always deleted. Any other turn may be kept, reassigned a role or
deleted, and empty turns may be inserted. ``edit_grammar`` finds each minimum-cost repair.

Repairs are planned on digests, and texts are shuffled only to join them to their edits. Turns are
sorted and split into bounded *chunks* (keyed by the ``piece`` column), so no task holds an entire
long conversation. Each chunk of such a conversation is reduced to a transfer matrix, and the
matrices alone determine the states at the chunk boundaries.
"""

from argparse import ArgumentParser
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from hashlib import sha256
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    position,
    regexp_count,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from jobsift.llm.batches import Texts, prevent_inlining, limit_arrow_batches, map_texts
from jobsift.llm.edit_grammar import (
    END_SYMBOL,
    FAULT_TYPES,
    ROLE_INITIALS,
    START,
    STATES,
    EditCosts,
    EditGrammar,
    Path,
    compute_min_cost_paths,
    flatten_rope,
)
from jobsift.operators.partitioning import skew_join
from jobsift.sources.scratch import materialize

TURNS_PER_CHUNK = 4_096

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# Rows with the same turn number and role are sorted by a text prefix of this length, then digest.
_TIEBREAK_PREFIX_LENGTH = 32
_SORT_COLUMNS = ("conversation", "turn", "role", "opening", "digest", "copy_no")

_COST_MATRIX_TYPE = pa.list_(
    pa.struct({"entry": pa.int8(), "exit": pa.int8(), "cost": pa.int64()})
)
_BOUNDARY_STATES_TYPE = pa.list_(
    pa.struct({"piece": pa.int64(), "entry": pa.int8(), "exit": pa.int8()})
)
_NEW_TURN_TYPE = pa.struct(
    {"edit": pa.string(), "role": pa.string(), "source": pa.int32()}
)
_PLAN_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "new_turns": pa.list_(_NEW_TURN_TYPE)}
)


@dataclass(frozen=True)
class ConversationRepair:
    """The repair plan for a set of conversations, as returned by ``repair_conversations``."""

    original: DataFrame
    pieces: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired turns: ``conv_id``, zero-based ``turn``, ``role`` and ``text``.

        ``edit`` is K (kept), R (role reassigned) or I (inserted). ``source_turn`` is the original
        turn number, if any.
        """
        turn_count = size("new_turns")
        turn_offset = F.sum(turn_count).over(
            _chunk_window().rowsBetween(Window.unboundedPreceding, -1)
        )
        split_chunks_df = self.pieces.where(col("is_split"))
        offsets_df = split_chunks_df.select("piece", turn_offset.alias("offset"))
        exploded_df = self.pieces.join(offsets_df, "piece", "left").select(
            "conversation",
            "offset",
            "rows",
            posexplode("new_turns").alias("place", "new"),
        )
        source_row = get("rows", col("new.source"))
        edited_df = exploded_df.select(
            "conversation.conv_id",
            (coalesce("offset", lit(0)) + col("place")).alias("turn"),
            coalesce("new.role", source_row.role).alias("role"),
            "new.edit",
            source_row.turn.alias("source_turn"),
            source_row.digest.alias("digest"),
        )
        texts_df = self.original.select(_message_digest(), "text").dropDuplicates(
            ["digest"]
        )
        is_inserted = col("edit") == "I"
        return (
            edited_df.where(~is_inserted)
            .join(texts_df.hint("merge"), "digest")
            .unionByName(edited_df.where(is_inserted).withColumn("text", lit("")))
            .select("conv_id", "turn", "role", "text", "edit", "source_turn")
        )

    def audits(self) -> DataFrame:
        """Return the fault counts, repair ``cost`` and ``audit`` string for each ``conv_id``.

        ``gaps`` counts missing turn numbers between the first and last turn. ``blank``,
        ``duplicate`` and ``truncated`` count the turns with that fault, and ``illegal`` counts
        invalid role transitions. ``audit`` has one letter per edit: D, I, K or R.
        """
        turn_numbers = array_compact("rows.turn")
        role_initials = array_join("rows.initial", "")
        chunk_stats_df = self.pieces.select(
            *self.pieces.drop("rows", "new_turns").columns,
            array_min(turn_numbers).alias("first_turn"),
            array_max(turn_numbers).alias("last_turn"),
            size(array_distinct(turn_numbers)).alias("numbers"),
            _count_illegal_transitions(role_initials).alias("illegal"),
            substring(role_initials, 1, 1).alias("opener"),
            substring(role_initials, -1, 1).alias("closer"),
        )
        prev_turn, prev_initial = (
            lag(name).over(_chunk_window()) for name in ("last_turn", "closer")
        )
        boundary_overlap = when(prev_turn == col("first_turn"), 1).otherwise(0)
        adjusted_df = chunk_stats_df.withColumns(
            {
                "numbers": col("numbers") - boundary_overlap,
                "illegal": col("illegal")
                + _count_illegal_transitions(concat_ws("", prev_initial, "opener")),
            }
        )
        turn_span = F.max("last_turn").cast("decimal(20)") - F.min("first_turn") + 1
        gap_count = least(
            coalesce(turn_span - F.sum("numbers"), lit(0)), lit(2**63 - 1)
        )
        chunk_audits = sort_array(collect_list(struct("piece", "audit"))).audit
        totals_df = adjusted_df.groupBy("conversation").agg(
            gap_count.cast("long").alias("gaps"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS[1:]),
            array_join(chunk_audits, "").alias("audit"),
        )
        return totals_df.select("conversation.conv_id", *COUNT_COLUMNS, "audit")


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    piece_turns: int = TURNS_PER_CHUNK,
) -> ConversationRepair:
    """Plan the minimum-cost repair of ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    Roles are identified by their first letter, and those of a repaired conversation match
    ``(s?(ua)+)?``. A turn's fault is the first that applies: blank (only ASCII whitespace),
    duplicate (same role and text as an earlier turn in the conversation) or truncated (does not end
    in ``.``, ``!`` or ``?``). Cost ties go to the repair with the lexicographically smallest audit.

    Turns are ordered by number, nulls first, then by role, text prefix and digest. A null text is
    blank, a null role is treated as unknown, and rows with a null ``conv_id`` form one
    conversation. A repeated row is a duplicate. Long texts are compared in full, other columns are
    ignored, and empty input gives empty results. The chunk size ``piece_turns`` does not affect
    the results.
    """
    turns_df = turns_df.select(
        "conv_id", col("turn").cast("long").alias("turn"), "role", "text"
    )
    chunks_df = materialize(
        _chunk_turns(_classify_turn_faults(turns_df), piece_turns),
        "conversation-pieces",
    )
    with_states_df = chunks_df.join(_borders(chunks_df, costs), "piece", "left")
    # The last chunk has a null exit state because it ends the conversation.
    plan = map_texts(
        partial(_build_edit_plans, costs),
        from_arrow_type(_PLAN_TYPE),
        _encode_chunk_symbols(closing=isnull("exit")),
        coalesce("entry", lit(START)),
        coalesce("exit", lit(START)),
    )
    plans_df = with_states_df.select(
        *chunks_df.columns,
        isnotnull("entry").alias("is_split"),
        prevent_inlining(plan).alias("plan"),
    )
    plans_df = plans_df.select("*", "plan.*").drop("plan")
    return ConversationRepair(turns_df, materialize(plans_df, "conversation-plans"))


def build_repair_report(
    turns_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Return the repair ``audits`` with the ``repaired_sha256`` of each conversation's transcript.

    Any ``conv_id`` in ``expected_df`` that has no turns is reported as an empty conversation.
    """
    repair = repair_conversations(turns_df)
    combined_df = repair.audits().unionByName(
        compute_transcript_digests(repair.turns()), True
    )
    if expected_df is not None:
        combined_df = combined_df.unionByName(
            expected_df.select("conv_id").distinct(), True
        )
    return combined_df.groupBy("conv_id").agg(
        *(coalesce(F.max(name), lit(0)).alias(name) for name in COUNT_COLUMNS),
        coalesce(F.max("audit"), lit("")).alias("audit"),
        coalesce(F.max("sha256"), lit(sha256().hexdigest())).alias("repaired_sha256"),
    )


def compute_transcript_digests(repaired_df: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of each ``conv_id``'s turns as newline-separated ``role:text`` lines.

    Partial SHA-256 hashes cannot be merged, so each conversation is streamed in turn order.
    """
    line = concat(when(col("turn") > 0, "\n").otherwise(""), "role", lit(":"), "text")
    sorted_df = repaired_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn"
    )
    schema = repaired_df.select("conv_id", lit("").alias("sha256")).schema.toNullable()
    lines_df = sorted_df.select("conv_id", line.cast("binary").alias("line"))
    return lines_df.mapInArrow(partial(_hash_groups, to_arrow_schema(schema)), schema)


def _classify_turn_faults(turns_df: DataFrame) -> DataFrame:
    """Label each turn with its ``fault`` and a ``row_no`` in sort order, and drop its text."""
    last_char = substring(rtrim("text", lit(" \t\n\v\f\r")), -1, 1)
    fault = (
        when(last_char.isin(*".!?"), "none")
        .when(last_char != "", "truncated")
        .otherwise("blank")
    )
    labeled_df = turns_df.select(
        # Wrap the key in a struct for null-safe equality.
        struct("conv_id").alias("conversation"),
        "turn",
        "role",
        substring("text", 1, _TIEBREAK_PREFIX_LENGTH).alias("opening"),
        _message_digest(),
        monotonically_increasing_id().alias("copy_no"),
        fault.alias("fault"),
    )
    # Materializing makes both generated IDs stable. copy_no lets identical rows span partitions.
    partitioned_df = materialize(labeled_df, "turn-marks").repartitionByRange(
        *_SORT_COLUMNS
    )
    sorted_df = partitioned_df.sortWithinPartitions(*_SORT_COLUMNS).drop(
        "opening", "copy_no"
    )
    sorted_df = materialize(
        sorted_df.withColumn("row_no", monotonically_increasing_id()), "turns"
    )
    non_blank_df = sorted_df.where(col("fault") != "blank")
    counts_df = non_blank_df.groupBy("digest").agg(
        F.min("row_no").alias("first"), F.count("*").alias("n")
    )
    joined_df = skew_join(
        sorted_df, counts_df.where(col("n") > 1), ["digest"], "row_no", "left"
    )
    fault = when(col("row_no") > col("first"), "duplicate").otherwise(col("fault"))
    return joined_df.withColumn("fault", fault)


def _chunk_turns(classified_df: DataFrame, piece_turns: int) -> DataFrame:
    """Split conversations into chunks of up to ``piece_turns`` ``rows``, with fault counts."""
    first_char = substring("role", 1, 1)
    initial = when(first_char.isin(*ROLE_INITIALS), first_char).otherwise(
        ROLE_INITIALS[-1]
    )
    fault_index = array_position(lit(list(FAULT_TYPES)), col("fault")) - 1
    symbol = char(
        len(ROLE_INITIALS) * fault_index + position(initial, lit(ROLE_INITIALS)) - 1
    )
    block_start = col("row_no") - col("row_no") % piece_turns
    encoded_df = classified_df.withColumns(
        {"initial": initial, "symbol": symbol, "block": block_start}
    )
    row = struct("row_no", "turn", "role", "digest", "initial", "symbol")
    chunks_df = encoded_df.groupBy("conversation", "block").agg(
        F.min("row_no").alias("piece"),
        sort_array(collect_list(row)).alias("rows"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULT_TYPES[1:]),
    )
    return chunks_df.drop("block")


def _borders(chunks_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the ``entry`` and ``exit`` states of each chunk in multi-chunk conversations."""
    chunk_ranges_df = chunks_df.groupBy("conversation").agg(
        F.min("piece").alias("first"), F.max("piece").alias("last")
    )
    multi_chunk_df = chunk_ranges_df.where(col("first") < col("last"))
    is_last = col("piece") == col("last")
    matrix = map_texts(
        partial(_matrices, costs),
        from_arrow_type(_COST_MATRIX_TYPE),
        _encode_chunk_symbols(is_last),
    )
    boundary_states_udf = arrow_udf(
        _solve_boundary_states, from_arrow_type(_BOUNDARY_STATES_TYPE)
    )
    return (
        skew_join(chunks_df, multi_chunk_df, ["conversation"], "piece")
        .select("last", "piece", matrix.alias("matrix"))
        .groupBy("last")
        .agg(sort_array(collect_list(struct("piece", "matrix"))).alias("matrices"))
        .select("last", inline(boundary_states_udf("matrices")))
        .select("piece", "entry", when(~is_last, col("exit")).alias("exit"))
    )


def _matrices(costs: EditCosts, symbols: Texts) -> pa.Array:
    """Return each chunk's transfer matrix as ordered (entry, exit, cost) tuples, without ropes."""
    sequences = symbols.to_list()
    grammar = EditGrammar(sequences, costs)

    def compute_matrix_entries(sequence: bytes) -> list[tuple[int, int, int]]:
        rows = {state: grammar.paths(sequence, state) for state in STATES}
        return [
            (state, exit_state, path.cost)
            for state in STATES
            for exit_state, path in rows[state].items()
        ]

    return pa.array(list(map(compute_matrix_entries, sequences)), _COST_MATRIX_TYPE)


def _solve_boundary_states(conversations: pa.Array) -> pa.Array:
    """Multiply each conversation's matrices, tracking the chunk boundary states in the ropes."""

    def decode_matrix(chunk: pa.StructScalar) -> list[dict[int, Path]]:
        chunk_id = chunk["piece"].as_py()
        rows = [{} for _ in STATES]
        for entry_state, exit_state, cost in map(dict.values, chunk["matrix"].as_py()):
            rows[entry_state][exit_state] = Path(
                cost, [(chunk_id, entry_state, exit_state)]
            )
        return rows

    best_paths = (
        compute_min_cost_paths(map(decode_matrix, chunks), START)[START]
        for chunks in conversations
    )
    return pa.array(
        [list(flatten_rope(path.rope)) for path in best_paths], _BOUNDARY_STATES_TYPE
    )


def _build_edit_plans(
    costs: EditCosts, symbols: Texts, entries: pa.Array, exits: pa.Array
) -> pa.Array:
    """Return each chunk's minimum-cost edits from entry to exit state, caching identical chunks."""
    sequences, plans = symbols.to_list(), []
    grammar = EditGrammar(sequences, costs)

    @cache
    def get_plan_index(sequence: bytes, entry_state: int, exit_state: int) -> int:
        path = grammar.paths(sequence, entry_state)[exit_state]
        row_indices = count()
        edits = [
            (*edit, None if edit.letter == "I" else next(row_indices))
            for edit in flatten_rope(path.rope)
        ]
        audit = "".join(letter for letter, _, _ in edits)
        plans.append((path.cost, audit, [edit for edit in edits if edit[0] != "D"]))
        return len(plans) - 1

    plan_indices = list(
        map(get_plan_index, sequences, entries.to_pylist(), exits.to_pylist())
    )
    return pa.array(plans, _PLAN_TYPE).take(pa.array(plan_indices, pa.int64()))


def _hash_groups(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key, lines in groupby(rows, itemgetter(0)):
            hasher = sha256()
            for _, line in lines:
                hasher.update(line)
            yield key, hasher.hexdigest()

    digests = iter_digests()
    while batch_rows := list(islice(digests, 10_000)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)


def _message_digest() -> Column:
    """Return a digest that identifies a message by its conversation, role and text."""
    header = to_json(struct("conv_id", "role"))
    hex_digest = sha2(concat_ws("", header, "text"), 256)
    return unhex(substring(hex_digest, 1, 32)).alias("digest")


def _encode_chunk_symbols(closing: Column) -> Column:
    return concat(
        array_join("rows.symbol", ""), when(closing, chr(END_SYMBOL)).otherwise("")
    )


def _count_illegal_transitions(role_initials: Column) -> Column:
    return regexp_count(role_initials, lit("(?!su|ua|au).(?=.)"))


def _chunk_window() -> WindowSpec:
    return Window.partitionBy("conversation").orderBy("piece")


def main() -> None:
    """Write the repaired conversations and their audits, as two tables in a new folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder with conversations.parquet")
    parser.add_argument("output", help="the folder to write")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("repair-turns").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    limit_arrow_batches(spark)
    repair = repair_conversations(
        spark.read.parquet(f"{args.data_dir}/conversations.parquet")
    )
    repair.turns().write.parquet(f"{args.output}/conversations.parquet")
    repair.audits().write.parquet(f"{args.output}/audits.parquet")


if __name__ == "__main__":
    main()
