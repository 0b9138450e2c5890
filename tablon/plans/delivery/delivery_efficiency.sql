-- The share of each run's queued adverts that the receiver took in.
WITH queued AS (
    SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY seq) - 1) // 100 AS batch_no
    FROM advert_outbox
    WHERE coalesce(advert_json, try(decode(advert_bytes))) IS NOT NULL
), sizes AS (
    SELECT run_id, batch_no, count(*) AS size FROM queued GROUP BY ALL
), receipts AS (
    SELECT run_id, batch_no, count(*) AS tries,
           last(status ORDER BY sent_at, receipt_id) = 200 AS delivered,
           coalesce(list_unique(last(rejected_ids ORDER BY sent_at, receipt_id)), 0) AS refused
    FROM (SELECT DISTINCT * FROM delivery_receipts)
    GROUP BY ALL
)
SELECT run_id,
       sum(size)::BIGINT AS adverts,
       count(*) AS batches,
       coalesce(sum(tries), 0)::BIGINT AS attempts,
       count(*) FILTER (delivered) AS delivered_batches,
       sum(if(delivered, least(refused, size), 0))::BIGINT AS rejected,
       sum(if(delivered, size, 0))::BIGINT - rejected AS inserted,
       100 * inserted / adverts AS efficiency_pct
FROM sizes LEFT JOIN receipts USING (run_id, batch_no)
GROUP BY run_id
