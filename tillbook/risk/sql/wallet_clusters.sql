-- Each wallet keeps taking the smallest label among those it was spent with.
WITH RECURSIVE spent AS (
    SELECT DISTINCT * FROM (
        SELECT _id, unnest(sources) AS wallet FROM chain_transactions WHERE state = 'confirmed'
    )
    WHERE wallet IS NOT NULL
), labelled (wallet, cluster_id) USING KEY (wallet) AS (
    SELECT DISTINCT wallet, wallet FROM spent
    UNION ALL
    SELECT other.wallet, min(changed.cluster_id)
    FROM labelled changed
    JOIN spent own ON own.wallet = changed.wallet
    JOIN spent other ON other._id = own._id
    JOIN recurring.labelled known ON known.wallet = other.wallet
    WHERE changed.cluster_id < known.cluster_id
    GROUP BY other.wallet
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labelled
