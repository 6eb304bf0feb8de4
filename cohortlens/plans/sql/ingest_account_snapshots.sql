-- Typed account-snapshot history with the snapshot date.
SELECT DISTINCT *, CAST(timezone('UTC', created_at) AS DATE) AS snapshot_date
FROM account_snapshots
