import datetime as dt

from pluvium.operators.training_log import early_stopping, latest_lines, log_lines

DDL = "run_id bigint, epoch int, loss double, val_loss double, mae double, val_mae double, logged_at timestamp_ntz"
T = dt.datetime(2025, 1, 1)


def lines(spark, rows):
    """Made-up training log lines: (run, epoch, val_loss, minutes after T)."""
    return spark.createDataFrame(
        [(r, e, 1.0, v, 0.5, v / 10 if v == v else v, T + dt.timedelta(minutes=m)) for r, e, v, m in rows], DDL
    )


def test_patience_example(spark):
    df = lines(spark, [(1, e, v, e) for e, v in enumerate([5.0, 4.0, 4.0, 4.5, 3.0], start=1)])
    row = early_stopping(latest_lines(df), patience=2).first()
    assert (row["stop_epoch"], row["best_epoch"], row["epochs"]) == (4, 2, 5)
    assert row["best_val_loss"] == 4.0


def test_resumed_lines_supersede_and_nan_never_improves(spark):
    df = lines(spark, [(1, 1, 5.0, 1), (1, 2, 6.0, 2), (1, 2, 3.0, 9), (1, 2, 3.0, 9), (2, 1, float("nan"), 1)])
    rows = {r["run_id"]: r for r in early_stopping(latest_lines(df)).collect()}
    assert rows[1]["best_epoch"] == 2 and rows[1]["best_val_loss"] == 3.0 and rows[1]["epochs"] == 2
    assert rows[2]["best_epoch"] is None and rows[2]["stop_epoch"] == 1


def test_log_lines_format(spark):
    df = spark.createDataFrame(
        [(7, 1, 26.77134, float("nan"), None, 4.629, T)], DDL
    )
    out = {r["line_no"]: r["line"] for r in log_lines(latest_lines(df)).collect()}
    assert out[0] == "Epoch\tLoss\tVal_Loss\tMAE\tVal_MAE"
    assert out[1] == "1\t26.7713\tnan\t\t4.6290"
