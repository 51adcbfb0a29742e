WITH ranks AS (
  SELECT request_id, id, rank, row_number() OVER (
    PARTITION BY request_id
    ORDER BY words DESC, typos, attribute, exactness DESC, proximity, listed_at_timestamp DESC, id
  ) AS trial
  FROM {{ranked_hits}}
)
SELECT request_id, (count(*) FILTER (rank <= 20))::INT AS page_hits,
       (count(*) FILTER (rank <= 20 AND trial <= 20))::INT AS shared_hits,
       (count(*) FILTER (rank <= 20 AND trial = rank))::INT AS same_rank_hits,
       min(id) FILTER (rank = 1) AS current_top_id, min(id) FILTER (trial = 1) AS trial_top_id
FROM search_requests LEFT JOIN ranks USING (request_id)
GROUP BY request_id
