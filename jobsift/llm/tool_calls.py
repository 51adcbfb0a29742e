"""Link tool calls to their results and serialize conversations as ordered, canonical JSON.

Uses only DataFrame functions. A conversation is never collected into a single row or task: links
and ordering are computed on small keys, and text payloads are shuffled once, to join their position.
"""

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_overlap,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    format_string,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_keys,
    overlay,
    parse_json,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rpad,
    rtrim,
    sequence,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from jobsift.operators.ordering import Frame, OrderedGroups, Running
from jobsift.operators.partitioning import (
    broadcast_if_small,
    estimated_bytes,
    skew_join,
)
from jobsift.sources.scratch import materialize

MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string, tool_call_id string,"
    " tool_calls array<struct<id: string, name: string, arguments: string>>"
)
TOOLS_SCHEMA = "name string, parameters string"

# In a call's arguments, ${some_id} references the result of the call with that ID.
REFERENCE_PATTERN = r'\$\{([^{}"]+)\}'
_CALL_KEY = ["conversation", "call_id"]
_LINK_KEY = [*_CALL_KEY, "reuse"]
# Sentinels: the event index of a message's text, and the level of a call in or downstream of a cycle.
_TEXT, _CYCLIC = -1, 2**31 - 1

# JSON tokens: a string after its opening quote; a number's sign, integer part, fraction and exponent.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"(-?)(\d+)\.?(\d*)(?:[eE]([+-]?\d+))?"
_NON_PLAIN_INTEGER_PATTERN = r"\d[.eE]|\d{16}|-0"
# Numbers that need more leading or trailing zeros than these limits use scientific notation.
_LEADING_ZEROS, _TRAILING_ZEROS = 5, 20


def link_tool_calls(
    messages: DataFrame, tools: DataFrame, reference: str | None = REFERENCE_PATTERN
) -> DataFrame:
    """Return one row per text, tool call and tool result in ``messages``, in training order.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (an array of ``id``,
    ``name`` and JSON ``arguments``) and, where the role is ``tool``, ``tool_call_id``. ``tools``
    has each tool's ``name`` and the JSON Schema of its ``parameters``. The first capture group of
    the ``reference`` regex extracts the call IDs that a call's arguments depend on; ``None``
    disables extraction.

    The output has ``conv_id``, a zero-based ``position``, ``turn``, ``kind``, ``call_id``, ``name``,
    ``faults`` and ``json`` (in ``canonical_json`` format). Later messages may reuse an ID: a result
    or reference resolves to the latest call with that ID so far, falling back to the first later
    one. The order is topological: turns ascend, a call follows the results it depends on from its
    own and earlier messages, and a result follows its call regardless of where it was logged.
    Validation errors are reported in ``faults`` and never drop a row:

    - calls: ``missing_id``, ``duplicate_id`` (within a message), ``unanswered``, ``unknown_tool``,
      ``invalid_json``, ``unknown_reference``, ``forward_reference`` (to a later message; does not
      affect ordering), ``cyclic_reference``, the ``schema_errors`` of the arguments, and
      ``unchecked_number`` (serialized exactly, but too long or too large to validate exactly);
    - results: ``orphan`` (no matching call; stays at its own turn) and ``duplicate_result``.

    Identical messages are deduplicated, and remaining ties on ``turn`` are broken by hash. Null
    conversation IDs form one conversation, null turns sort first, and null fields are omitted from
    the JSON. Null arguments default to ``{}``. Text is never truncated, extra columns are ignored,
    and empty input produces empty output. If a tool has multiple schemas, the lexicographically
    smallest one that is valid JSON is used.
    """
    events = _explode_events(messages, reference or "((?!))")
    positions = _link_and_order_events(
        materialize(events.drop("role", "text", "arguments"), "chat-events")
    )
    schemas = materialize(
        tools.where(try_parse_json("parameters").isNotNull())
        .groupBy("name")
        .agg(F.min("parameters").alias("parameters"))
        .withColumn("parameters", canonical_json(col("parameters"))),
        "tool-schemas",
    )
    payloads = events.select(
        "conversation", "event", "role", "text", "arguments", "name"
    )
    positioned_events = (
        payloads.join(
            broadcast_if_small(schemas, 8 * estimated_bytes(schemas)), "name", "left"
        )
        .drop("name")
        .dropDuplicates(["conversation", "event"])
        .join(positions, ["conversation", "event"])
        .withColumn("canonical", canonical_json(coalesce("arguments", lit("{}"))))
    )
    return positioned_events.select(
        "conversation.conv_id",
        "position",
        "event.turn",
        "kind",
        "call_id",
        "name",
        concat("faults", _argument_errors()).alias("faults"),
        _event_json().alias("json"),
    )


def canonical_json(text: Column) -> Column:
    """Normalize JSON by sorting keys and removing whitespace. Return null for invalid JSON.

    Numbers of any size keep their exact value and are normalized to a single representation.
    """

    def tag_token(token: Column) -> Column:
        return (
            when(token.startswith('"'), overlay(token, lit('"s'), 1, 1))
            .when(
                token.rlike(f"^{_NUMBER_PATTERN}"),
                format_string('"n%s"', _canonical_number(token)),
            )
            .otherwise(token)
        )

    # Variants sort keys but round numbers, so anything beyond plain integers round-trips as a string.
    tagged_json = to_json(
        parse_json(array_join(transform(_tokenize_json(text), tag_token), ""))
    )
    lossless_json = regexp_replace(
        tagged_json, f'(")s({_STRING_TAIL_PATTERN})|"n([^"]*)"', "$1$2$3"
    )
    parsed = try_parse_json(text)
    needs_tagging = text.rlike(_NON_PLAIN_INTEGER_PATTERN) & parsed.isNotNull()
    return when(needs_tagging, lossless_json).otherwise(to_json(parsed))


def call_dependency_levels(call_ids: Column, references: Column) -> Column:
    """Return the length of the longest dependency chain for each call within one message.

    ``references`` lists the IDs that each call depends on. Runs Kahn's algorithm level by level;
    a call in or downstream of a cycle is never visited and gets null.
    """

    def advance_level(state: Column, level: Column) -> Column:
        def assign_level(call_level: Column, dependencies: Column) -> Column:
            return coalesce(
                call_level, when(~arrays_overlap(dependencies, state.waiting), level)
            )

        levels = zip_with(state.levels, references, assign_level)
        pending_ids = zip_with(
            call_ids, levels, lambda id_, call_level: when(call_level.isNull(), id_)
        )
        should_continue = (level == 0) | array_contains(state.levels, level - 1)
        next_state = struct(
            levels.alias("levels"), array_compact(pending_ids).alias("waiting")
        )
        return when(should_continue, next_state).otherwise(state)

    initial_levels = transform(call_ids, lambda _: lit(None).cast("int"))
    initial_state = struct(
        initial_levels.alias("levels"), array_compact(call_ids).alias("waiting")
    )
    level_range = transform(call_ids, lambda _, index: index)
    return aggregate(
        level_range, initial_state, advance_level, lambda state: state.levels
    )


def _explode_events(messages: DataFrame, reference: str) -> DataFrame:
    """Explode messages into one row per text, result or tool call, keyed by ``event``."""
    fields = struct("role", "text", "tool_calls", "tool_call_id")
    calls = coalesce("tool_calls", array())

    def extract_references(call: Column) -> Column:
        matches = regexp_extract_all(coalesce(call.arguments, lit("")), lit(reference))
        return array_distinct(matches)

    parsed = messages.select(
        struct("conv_id").alias("conversation"),
        *("turn", "role", "text", "tool_call_id"),
        xxhash64(to_json(fields)).alias("digest"),
        calls.alias("calls"),
        transform(calls, extract_references).alias("references"),
    )
    levels = call_dependency_levels(col("calls.id"), col("references")).alias("level")
    zipped_calls = arrays_zip(col("calls").alias("call"), "references", levels)
    # The leading null is a placeholder for the message itself.
    parts = posexplode(concat(array(lit(None)), zipped_calls)).alias("slot", "part")
    is_call = col("slot") > 0
    is_result = col("role").eqNullSafe("tool")
    has_only_calls = (
        (F.size("calls") > 0) & ~is_result & (coalesce(F.length("text"), lit(0)) == 0)
    )
    return (
        parsed.select("*", parts)
        .where(is_call | ~has_only_calls)
        .select(
            "conversation",
            struct("turn", "digest", (col("slot") + _TEXT).alias("index")).alias(
                "event"
            ),
            when(is_call, "call")
            .when(is_result, "result")
            .otherwise("message")
            .alias("kind"),
            when(is_call, col("part.call.id"))
            .when(is_result, col("tool_call_id"))
            .alias("call_id"),
            when(is_call, coalesce("part.level", lit(_CYCLIC)))
            .otherwise(_TEXT)
            .alias("level"),
            *("part.references", "part.call.name", "part.call.arguments", "role"),
            when(~is_call, col("text")).alias("text"),
        )
    )


def _link_and_order_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and compute their ``position``, tool ``name`` and link errors (``faults``)."""
    references = events.select(
        "conversation", "event", explode("references").alias("call_id")
    )
    events, references = _with_reuse_count(events, references)
    events = events.dropDuplicates(["conversation", "event"])
    is_call = col("kind") == "call"
    is_result = col("kind") == "result"
    events_with_id = events.where(col("call_id").isNotNull())
    first_calls = events_with_id.where(is_call).groupBy(_LINK_KEY)
    first_calls = first_calls.agg(F.min(struct("event", "level", "name")).alias("call"))
    first_results = (
        events_with_id.where(is_result)
        .groupBy(_LINK_KEY)
        .agg(F.min("event").alias("result"))
    )
    links = first_calls.join(first_results.hint("shuffle_hash"), _LINK_KEY, "left")
    links = materialize(links, "links")
    reference_flags = (
        skew_join(references, links, _LINK_KEY, "event", "left")
        .groupBy("conversation", "event")
        .agg(
            bool_or(col("call").isNull()).alias("refers_to_nothing"),
            bool_or(_message_key("call.event") > _message_key("event")).alias(
                "refers_ahead"
            ),
        )
    )
    checks = {
        "missing_id": is_call & col("call_id").isNull(),
        "duplicate_id": is_call & (col("call.event") != col("event")),
        "unanswered": is_call & col("result").isNull(),
        "unknown_reference": col("refers_to_nothing"),
        "forward_reference": col("refers_ahead"),
        "cyclic_reference": col("level") == _CYCLIC,
        "orphan": is_result & col("call").isNull(),
        "duplicate_result": is_result & (col("result") != col("event")),
    }
    errors = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    # A result sorts by its call's message and level, after all calls at that level.
    default_anchor = struct("event", "level", "name")
    anchor = coalesce(when(is_result, col("call")), default_anchor)
    sort_keys = {
        "anchor_turn": anchor.event.turn,
        "anchor_digest": anchor.event.digest,
        "anchor_level": anchor.level,
        "is_result": is_result,
        "anchor_index": anchor.event.index,
    }
    linked = (
        skew_join(events, links, _LINK_KEY, "event", "left")
        .join(reference_flags, ["conversation", "event"], "left")
        .select(
            *("conversation", "event", "kind", "call_id"),
            anchor["name"].alias("name"),
            errors.alias("faults"),
            *(value.alias(name) for name, value in sort_keys.items()),
        )
    )
    ordered = OrderedGroups.of(
        materialize(linked, "linked"), ["conversation"], [*sort_keys, "event"]
    )
    numbered = ordered.with_running(seen=Running(F.sum, lit(1), Frame.THROUGH)).rows
    return numbered.withColumn("position", col("seen") - 1).drop("seen", *sort_keys)


def _with_reuse_count(events: DataFrame, references: DataFrame) -> list[DataFrame]:
    """Add ``reuse`` to both DataFrames: the running count of messages that reused the call ID."""
    calls = events.where((col("kind") == "call") & isnotnull("call_id"))
    reused_ids = materialize(
        calls.groupBy(_CALL_KEY).count().where(col("count") > 1), "reused-ids"
    )
    if reused_ids.isEmpty():
        return [df.withColumn("reuse", lit(0)) for df in (events, references)]
    join_key = [*_CALL_KEY, "message"]
    keyed_dfs = [
        df.withColumn("message", _message_key("event")) for df in (events, references)
    ]
    is_call = col("kind").eqNullSafe("call").cast("int")
    occurrences = keyed_dfs[0].unionByName(keyed_dfs[1], allowMissingColumns=True)
    occurrences = occurrences.groupBy(join_key).agg(F.max(is_call).alias("calls"))
    ordered = OrderedGroups.of(
        skew_join(occurrences, reused_ids, _CALL_KEY, "message"), _CALL_KEY, ["message"]
    )
    running_counts = ordered.with_running(so_far=Running(F.sum, col("calls"))).rows
    reuse_counts = running_counts.select(
        *join_key, (col("so_far") - 1).alias("reuse")
    ).where(col("reuse") > 0)
    reuse_counts = materialize(reuse_counts, "reuses")
    return [
        df.join(reuse_counts, join_key, "left").fillna(0, ["reuse"]).drop("message")
        for df in keyed_dfs
    ]


def _message_key(event_col: str) -> Column:
    return struct(f"{event_col}.turn", f"{event_col}.digest")


def _argument_errors() -> Column:
    canonical = col("canonical")
    errors = schema_errors(parse_json(canonical), parse_json("parameters"))
    loses_precision = canonical.rlike(_NON_PLAIN_INTEGER_PATTERN) & exists(
        _tokenize_json(canonical), _loses_precision_as_double
    )
    return (
        when(col("kind") != "call", array())
        .when(col("parameters").isNull(), lit(["unknown_tool"]))
        .when(canonical.isNull(), lit(["invalid_json"]))
        .otherwise(
            array_compact(
                array_append(errors, when(loses_precision, "unchecked_number"))
            )
        )
    )


def _event_json() -> Column:
    """Serialize an event with sorted keys. Arguments that are not valid JSON are kept as a string."""
    is_call = col("kind") == "call"
    fields = struct(
        when(is_call & isnull("canonical"), col("arguments")).alias("arguments"),
        "call_id",
        col("text").alias("content"),
        "name",
        "role",
        col("kind").alias("type"),
    )
    arguments_prefix = when(
        is_call, concat(lit('{"arguments":'), "canonical", lit(","))
    )
    fields_json = to_json(fields, {"ignoreNullFields": "true"})
    return overlay(fields_json, coalesce(arguments_prefix, lit("{")), 1, 1)


def _tokenize_json(text: Column) -> Column:
    """Split JSON into string tokens, number tokens and the text between them."""
    return regexp_extract_all(
        text, lit(f'"{_STRING_TAIL_PATTERN}|{_NUMBER_PATTERN}|[^"0-9-]++'), 0
    )


def _canonical_number(number: Column) -> Column:
    """Normalize a number, stripping redundant zeros. Leave it as is if its exponent exceeds 32 bits."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(number, _NUMBER_PATTERN, n) for n in range(1, 5)
    )
    unpadded = regexp_replace(concat(integer_part, fraction), "^0+", "")
    zero = lit("0")
    exponent_value = (
        when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    )
    # The value is 0.<digits> * 10^point.
    normalized = struct(
        rtrim(unpadded, zero).alias("digits"),
        (exponent_value + F.length(unpadded) - F.length(fraction)).alias("point"),
    )

    def format_number(parts: Column) -> Column:
        digits = parts.digits
        point = parts.point
        n_zeros = parts.point - F.length(parts.digits)

        def insert_decimal_point(offset: Column) -> Column:
            return rtrim(overlay(digits, lit("."), offset.cast("int") + 1, 0), lit("."))

        magnitude = (
            when(
                n_zeros.between(0, _TRAILING_ZEROS),
                rpad(digits, point.cast("int"), zero),
            )
            .when((n_zeros < 0) & (point > 0), insert_decimal_point(point))
            .when(
                point.between(-_LEADING_ZEROS, 0),
                concat(lit("0."), repeat(zero, -point.cast("int")), digits),
            )
            .otherwise(format_string("%se%+d", insert_decimal_point(lit(1)), point - 1))
        )
        return when(digits == "", zero).otherwise(concat(sign, magnitude))

    return when(exponent_value.isNull(), number).otherwise(
        transform(array(normalized), format_number)[0]
    )


def _loses_precision_as_double(token: Column) -> Column:
    """Check whether a canonical JSON token is a number that does not round-trip through a double."""
    rounded = token.try_cast("double").cast("string")
    return rounded.endswith("Infinity") | (_canonical_number(rounded) != token)


# JSON Schema validation, implemented as Spark SQL expressions over variants.
#
# Supported keywords: ``type``, ``enum``, ``const``, ``minimum``, ``maximum``, ``minLength``,
# ``maxLength``, ``minItems``, ``maxItems``, ``items``, ``required``, ``properties`` and
# ``additionalProperties``, nested to any depth. Any other keyword that may constrain a value is
# reported as an error, so a value with no errors is guaranteed to be fully validated.

_SUPPORTED_KEYWORDS = (
    "type enum const minimum maximum minLength maxLength minItems maxItems items required"
    " properties additionalProperties"
).split()
# Annotation, identifier and definition keywords, which impose no constraints on a value.
_ANNOTATIONS = (
    "title description default examples deprecated readOnly writeOnly contentEncoding"
    " contentMediaType $schema $id $anchor $comment $defs definitions"
).split()

_NODES_SCHEMA = "array<struct<path: string, value: variant, schema: variant>>"
_MEMBERS = "map<string, variant>"
_ITEMS = "array<variant>"


def schema_errors(value: Column, schema: Column) -> Column:
    """Validate ``value`` against ``schema`` (both variants) and return all errors as ``keyword:path``.

    An applicable constraint that cannot be validated yields ``unsupported_keyword:keyword:path``.
    The value is traversed breadth-first, so the expression size does not grow with nesting depth.
    """
    root = array(_make_node(lit("$"), value, schema)).cast(_NODES_SCHEMA)
    initial_state = struct(
        root.alias("nodes"), array().cast("array<string>").alias("faults")
    )

    def validate_level(state: Column, _: Column) -> Column:
        errors = flatten(transform(state.nodes, _node_errors))
        children = flatten(transform(state.nodes, _child_nodes))
        return struct(
            children.alias("nodes"), concat(state.faults, errors).alias("faults")
        )

    # The number of objects in a schema is an upper bound on its depth.
    levels = sequence(lit(0), regexp_count(to_json(schema), lit("[{]")))
    return aggregate(
        levels, initial_state, validate_level, lambda state: sort_array(state.faults)
    )


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_keyword(node: Column, keyword: str, data_type: str) -> Column:
    return try_variant_get(node["schema"], f"$.{keyword}", data_type)


def _content(node: Column, data_type: str) -> Column:
    return try_variant_get(node["value"], "$", data_type)


def _child_nodes(node: Column) -> Column:
    """Return a node for each object member or array item that has a subschema.

    Children that ``patternProperties`` or ``prefixItems`` may cover are not validated against
    ``additionalProperties`` or ``items``.
    """

    def make_member_node(entry: Column) -> Column:
        property_schema = try_element_at(
            _get_keyword(node, "properties", _MEMBERS), entry.key
        )
        has_no_patterns = _get_keyword(node, "patternProperties", "variant").isNull()
        additional_schema = when(
            has_no_patterns, _get_keyword(node, "additionalProperties", "variant")
        )
        schema = coalesce(property_schema, additional_schema)
        return _make_node(concat(node.path, lit("."), entry.key), entry.value, schema)

    def make_item_node(value: Column, index: Column) -> Column:
        path = format_string("%s[%d]", node.path, index)
        n_prefix_items = coalesce(
            array_size(_get_keyword(node, "prefixItems", _ITEMS)), lit(0)
        )
        return _make_node(
            path,
            value,
            when(index >= n_prefix_items, _get_keyword(node, "items", "variant")),
        )

    children = coalesce(
        transform(map_entries(_content(node, _MEMBERS)), make_member_node),
        transform(_content(node, _ITEMS), make_item_node),
        array().cast(_NODES_SCHEMA),
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _node_errors(node: Column) -> Column:
    """Return the validation errors for a single node.

    A check evaluates to null and passes if its keyword is absent or applies to a different type.
    """
    value_json = to_json(node["value"])
    json_type = (
        when(value_json.startswith("{"), "object")
        .when(value_json.startswith('"'), "string")
        .when(value_json.startswith("["), "array")
        .when(value_json.isin("true", "false"), "boolean")
        .when(value_json == "null", "null")
        .otherwise("number")
    )
    number = value_json.try_cast("double")
    length = when(value_json.startswith('"'), F.length(_content(node, "string")))
    size = array_size(_content(node, _ITEMS))
    single_type = split(_get_keyword(node, "type", "string"), " ")
    allowed_types = coalesce(_get_keyword(node, "type", "array<string>"), single_type)
    is_allowed_integer = array_contains(allowed_types, "integer") & (
        number % 1
    ).eqNullSafe(0)
    enum_values = transform(
        _get_keyword(node, "enum", _ITEMS), lambda choice: to_json(choice)
    )
    checks = {
        "unexpected": ~try_variant_get(node["schema"], "$", "boolean"),
        "type": ~(array_contains(allowed_types, json_type) | is_allowed_integer),
        "enum": ~array_contains(enum_values, value_json),
        "const": to_json(_get_keyword(node, "const", "variant")) != value_json,
        "minimum": _get_keyword(node, "minimum", "double") > number,
        "maximum": _get_keyword(node, "maximum", "double") < number,
        "minLength": _get_keyword(node, "minLength", "long") > length,
        "maxLength": _get_keyword(node, "maxLength", "long") < length,
        "minItems": _get_keyword(node, "minItems", "long") > size,
        "maxItems": _get_keyword(node, "maxItems", "long") < size,
    }
    errors = [
        when(failed, concat(lit(f"{name}:"), node.path))
        for name, failed in checks.items()
    ]
    required_keys = _get_keyword(node, "required", "array<string>")
    missing_keys = array_except(required_keys, map_keys(_content(node, _MEMBERS)))
    required_errors = transform(
        missing_keys, lambda name: format_string("required:%s.%s", node.path, name)
    )

    keywords = map_keys(try_variant_get(node["schema"], "$", _MEMBERS))
    unsupported_keywords = F.filter(
        keywords, lambda name: ~name.isin(_SUPPORTED_KEYWORDS + _ANNOTATIONS)
    )
    # Older drafts allow ``items`` to be a list of schemas, one per position (tuple validation).
    tuple_items = when(_get_keyword(node, "items", _ITEMS).isNotNull(), "items")
    unsupported_errors = transform(
        array_compact(array_append(unsupported_keywords, tuple_items)),
        lambda name: format_string("unsupported_keyword:%s:%s", name, node.path),
    )
    return concat(
        array_compact(array(*errors)),
        coalesce(required_errors, array()),
        coalesce(unsupported_errors, array()),
    )


def main() -> None:
    """Write the linked, ordered and checked conversations to a new folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with messages.parquet and tools.parquet"
    )
    parser.add_argument("output", help="the folder to write")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("tool-calls").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    messages = spark.read.schema(MESSAGES_SCHEMA).parquet(
        f"{args.data_dir}/messages.parquet"
    )
    tools = spark.read.schema(TOOLS_SCHEMA).parquet(f"{args.data_dir}/tools.parquet")
    link_tool_calls(messages, tools).write.parquet(args.output)


if __name__ == "__main__":
    main()
