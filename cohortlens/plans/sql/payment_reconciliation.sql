-- Ids on which the ledger and the processor's amounts disagree, by issue.
WITH p AS (SELECT DISTINCT transaction_id AS id FROM payments),
a AS (SELECT DISTINCT transaction_id AS id, gross_amount AS gross, refunded_transaction_id AS charge FROM payment_amounts),
r AS (SELECT charge AS id, SUM(COALESCE(gross, 0)) AS refunded FROM a WHERE id LIKE 're%' GROUP BY charge)
SELECT id AS transaction_id, 'no_amount' AS issue, NULL AS amount FROM p
WHERE id NOT IN (SELECT id FROM a WHERE gross IS NOT NULL)
UNION ALL
SELECT id, 'no_payment', gross FROM a WHERE id NOT IN (SELECT id FROM p)
UNION ALL
SELECT id, 'unlinked_refund', gross FROM a
WHERE id LIKE 're%' AND (charge IS NULL OR charge NOT IN (SELECT id FROM p))
UNION ALL
SELECT a.id, 'over_refunded', refunded - gross FROM a JOIN r ON r.id = a.id
WHERE gross < refunded AND a.id IN (SELECT id FROM p)
