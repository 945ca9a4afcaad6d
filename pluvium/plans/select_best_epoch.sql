-- select_best_epoch: DuckDB SQL over the input tables, stating what the job of the same name returns.
WITH l AS (
  SELECT run_id, epoch, arg_max((loss, val_loss, mae, val_mae), (logged_at, loss, val_loss, mae, val_mae)) AS m FROM training_epochs GROUP BY 1, 2),
e AS (SELECT run_id, epoch, m[1] AS loss, m[2] AS val_loss, m[3] AS mae, m[4] AS val_mae FROM l),
v AS (SELECT *, CASE WHEN NOT isnan(val_loss) THEN val_loss END AS vv FROM e),
imp AS (SELECT *, vv IS NOT NULL AND (min(vv) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                  OR vv < min(vv) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS improved FROM v),
li AS (SELECT *, coalesce(max(CASE WHEN improved THEN epoch END) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last_imp FROM imp),
runs AS (SELECT run_id, CAST(count(*) AS INTEGER) AS epochs, CAST(coalesce(min(CASE WHEN epoch - last_imp >= 10 THEN epoch END), max(epoch)) AS INTEGER) AS stop_epoch FROM li GROUP BY run_id),
best AS (SELECT li.run_id, arg_max((li.epoch, li.val_loss, li.val_mae), li.epoch) AS b FROM li JOIN runs r USING (run_id)
         WHERE li.improved AND li.epoch <= r.stop_epoch GROUP BY li.run_id)
SELECT r.run_id, r.epochs, r.stop_epoch, CAST(b.b[1] AS INTEGER) AS best_epoch, b.b[2] AS best_val_loss, b.b[3] AS best_val_mae
FROM runs r LEFT JOIN best b USING (run_id)
