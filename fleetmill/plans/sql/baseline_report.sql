WITH matrix AS {{baseline_confusion}}, ratios AS (
    SELECT
        actual::VARCHAR AS label, n_rows AS correct, support,
        coalesce(n_rows / nullif(predictions, 0), 0) AS p, coalesce(n_rows / nullif(support, 0), 0) AS r
    FROM (
        SELECT *, sum(n_rows) OVER (PARTITION BY actual) AS support,
            sum(n_rows) OVER (PARTITION BY predicted) AS predictions
        FROM matrix
    )
    WHERE actual = predicted
), measures AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f FROM ratios)
SELECT label, p AS "precision", r AS recall, f AS f1, support::BIGINT AS support
FROM (
    SELECT label, p, r, f, support FROM measures
    UNION ALL
    SELECT 'accuracy', sum(correct) / sum(support), sum(correct) / sum(support), sum(correct) / sum(support),
        sum(support)
    FROM measures
    UNION ALL
    SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support) FROM measures
    UNION ALL
    SELECT 'weighted avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support), sum(support)
    FROM measures
)
WHERE support IS NOT NULL
