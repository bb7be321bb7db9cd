-- What becomes of each month of 2016 at the landing area.
SELECT source_month, found,
       CASE WHEN found = 'valid' THEN 'skipped'
            WHEN first_body >= 1000000 OR second_body >= 1000000 THEN 'fetched'
            ELSE 'failed' END AS outcome,
       CASE WHEN found = 'valid' THEN 0 WHEN first_body >= 1000000 THEN 1 ELSE 2 END AS attempts,
       CASE attempts WHEN 0 THEN size_bytes WHEN 1 THEN first_body
            ELSE coalesce(second_body, first_body, size_bytes) END AS stored_bytes
FROM (
    SELECT months.source_month, size_bytes,
           one.body_bytes AS first_body, two.body_bytes AS second_body,
           CASE WHEN size_bytes > 1000000 THEN 'valid'
                WHEN size_bytes IS NULL THEN 'missing' ELSE 'undersized' END AS found
    FROM (SELECT printf('2016-%02d', range) AS source_month FROM range(1, 13)) months
    LEFT JOIN landing_objects ON object_key = months.source_month || '.parquet'
    LEFT JOIN fetch_responses one
      ON one.source_month = months.source_month AND one.attempt = 1 AND one.http_status = 200
    LEFT JOIN fetch_responses two
      ON two.source_month = months.source_month AND two.attempt = 2 AND two.http_status = 200
)
