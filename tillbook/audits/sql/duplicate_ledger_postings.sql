WITH entries AS (
    SELECT DISTINCT id, transactionid, createdat,
        [transactionid, transactiontype, amount, currency, debitcredit, merchantid] AS likeness
    FROM ledger
    WHERE transactionid IS NOT NULL AND createdat IS NOT NULL
), gaps AS (
    SELECT *, createdat - lag(createdat) OVER (PARTITION BY likeness ORDER BY createdat, id) AS gap
    FROM entries
), runs AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 SECOND)
        OVER (PARTITION BY likeness ORDER BY createdat, id) AS run
    FROM gaps
)
SELECT id, transactionid, createdat, first_value(id) OVER one_run AS original_id,
    CAST(row_number() OVER one_run - 1 AS INTEGER) AS repeat_no
FROM runs
WINDOW one_run AS (PARTITION BY likeness, run ORDER BY createdat, id)
QUALIFY repeat_no > 0
