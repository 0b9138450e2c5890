-- Each run's queued texts in batches of 100, with the status of the latest receipt.
WITH queued AS (
    SELECT run_id, seq, text, ((row_number() OVER (PARTITION BY run_id ORDER BY seq) - 1) // 100)::INT AS batch_no
    FROM (SELECT *, coalesce(advert_json, try(decode(advert_bytes))) AS text FROM advert_outbox)
    WHERE text IS NOT NULL
), batches AS (
    SELECT run_id, batch_no, count(*)::INT AS adverts, min(seq) AS first_seq, max(seq) AS last_seq,
           '[' || string_agg(text, ',' ORDER BY seq) || ']' AS payload
    FROM queued
    GROUP BY ALL
), receipts AS (
    SELECT run_id, batch_no, last(status ORDER BY sent_at, receipt_id) AS status FROM delivery_receipts GROUP BY ALL
)
SELECT *, status IS DISTINCT FROM 200 AS failed
FROM batches LEFT JOIN receipts USING (run_id, batch_no)
