SELECT ingest_seq, id, reason FROM (
    SELECT ingest_seq, trim(id) AS id,
           CASE WHEN row_number() OVER (PARTITION BY trim(id) ORDER BY ingest_seq DESC) > 1 THEN 'superseded'
                WHEN coalesce(CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?')
                                   THEN TRY_CAST(regexp_extract(trim(total), '^[+-]?[0-9]+', 0) AS INTEGER) END, 0) <= 0
                THEN 'invalid_total' END AS reason
    FROM latest_score_rows
) WHERE reason IS NOT NULL
