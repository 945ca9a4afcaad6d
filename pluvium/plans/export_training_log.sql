-- export_training_log: DuckDB SQL over the input tables, stating what the job of the same name returns.
WITH l AS (
  SELECT run_id, epoch, arg_max((loss, val_loss, mae, val_mae), (logged_at, loss, val_loss, mae, val_mae)) AS m FROM training_epochs GROUP BY 1, 2),
e AS (SELECT run_id, epoch, m[1] AS loss, m[2] AS val_loss, m[3] AS mae, m[4] AS val_mae FROM l)
SELECT DISTINCT run_id, CAST(0 AS INTEGER) AS line_no, 'Epoch' || chr(9) || 'Loss' || chr(9) || 'Val_Loss' || chr(9) || 'MAE' || chr(9) || 'Val_MAE' AS line FROM e
UNION ALL
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS INTEGER) AS line_no,
       concat_ws(chr(9), CAST(epoch AS VARCHAR), CASE WHEN loss IS NULL THEN '' WHEN isnan(loss) THEN 'nan' ELSE printf('%.4f', loss) END, CASE WHEN val_loss IS NULL THEN '' WHEN isnan(val_loss) THEN 'nan' ELSE printf('%.4f', val_loss) END, CASE WHEN mae IS NULL THEN '' WHEN isnan(mae) THEN 'nan' ELSE printf('%.4f', mae) END, CASE WHEN val_mae IS NULL THEN '' WHEN isnan(val_mae) THEN 'nan' ELSE printf('%.4f', val_mae) END) AS line FROM e
