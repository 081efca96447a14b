WITH latest AS (
  SELECT * FROM (SELECT DISTINCT response_id, received_at, score, "comment" FROM survey_responses)
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1
), comments AS (
  SELECT response_id, score >= 4 AS happy,
         list_filter(regexp_split_to_array(lower("comment"), '[^\p{L}\p{M}\p{Nd}]+'), lambda x: x <> '') AS words
  FROM latest WHERE "comment" IS NOT NULL AND (score >= 4 OR score <= 2)
), terms AS (
  SELECT DISTINCT response_id, happy, unnest(words) AS term FROM comments
  UNION
  SELECT DISTINCT response_id, happy, unnest(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) FROM comments
), totals AS (
  SELECT count(*) FILTER (happy) AS h_all, count(*) FILTER (NOT happy) AS u_all FROM comments
), counted AS (
  SELECT term, count(*) FILTER (happy) AS h, count(*) FILTER (NOT happy) AS u FROM terms GROUP BY term
)
SELECT term, h AS happy_comments, u AS unhappy_comments,
       ln((u + 0.5) / (u_all - u + 0.5)) - ln((h + 0.5) / (h_all - h + 0.5)) AS log_odds
FROM counted, totals
