-- describe_weather: DuckDB SQL over the input tables, stating what the job of the same name returns.
SELECT 'temp' AS measure, count(CASE WHEN NOT isnan(temp) THEN temp END) AS count, avg(CASE WHEN NOT isnan(temp) THEN temp END) AS mean, stddev_samp(CASE WHEN NOT isnan(temp) THEN temp END) AS std, min(CASE WHEN NOT isnan(temp) THEN temp END) AS min,
    quantile_cont(CASE WHEN NOT isnan(temp) THEN temp END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(temp) THEN temp END, 0.5) AS median, quantile_cont(CASE WHEN NOT isnan(temp) THEN temp END, 0.75) AS q3, max(CASE WHEN NOT isnan(temp) THEN temp END) AS max FROM weather_hourly
UNION ALL SELECT 'dwpt' AS measure, count(CASE WHEN NOT isnan(dwpt) THEN dwpt END) AS count, avg(CASE WHEN NOT isnan(dwpt) THEN dwpt END) AS mean, stddev_samp(CASE WHEN NOT isnan(dwpt) THEN dwpt END) AS std, min(CASE WHEN NOT isnan(dwpt) THEN dwpt END) AS min,
    quantile_cont(CASE WHEN NOT isnan(dwpt) THEN dwpt END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(dwpt) THEN dwpt END, 0.5) AS median, quantile_cont(CASE WHEN NOT isnan(dwpt) THEN dwpt END, 0.75) AS q3, max(CASE WHEN NOT isnan(dwpt) THEN dwpt END) AS max FROM weather_hourly
UNION ALL SELECT 'rhum' AS measure, count(CASE WHEN NOT isnan(rhum) THEN rhum END) AS count, avg(CASE WHEN NOT isnan(rhum) THEN rhum END) AS mean, stddev_samp(CASE WHEN NOT isnan(rhum) THEN rhum END) AS std, min(CASE WHEN NOT isnan(rhum) THEN rhum END) AS min,
    quantile_cont(CASE WHEN NOT isnan(rhum) THEN rhum END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(rhum) THEN rhum END, 0.5) AS median, quantile_cont(CASE WHEN NOT isnan(rhum) THEN rhum END, 0.75) AS q3, max(CASE WHEN NOT isnan(rhum) THEN rhum END) AS max FROM weather_hourly
UNION ALL SELECT 'prcp' AS measure, count(CASE WHEN NOT isnan(prcp) THEN prcp END) AS count, avg(CASE WHEN NOT isnan(prcp) THEN prcp END) AS mean, stddev_samp(CASE WHEN NOT isnan(prcp) THEN prcp END) AS std, min(CASE WHEN NOT isnan(prcp) THEN prcp END) AS min,
    quantile_cont(CASE WHEN NOT isnan(prcp) THEN prcp END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(prcp) THEN prcp END, 0.5) AS median, quantile_cont(CASE WHEN NOT isnan(prcp) THEN prcp END, 0.75) AS q3, max(CASE WHEN NOT isnan(prcp) THEN prcp END) AS max FROM weather_hourly
UNION ALL SELECT 'wdir' AS measure, count(CASE WHEN NOT isnan(wdir) THEN wdir END) AS count, avg(CASE WHEN NOT isnan(wdir) THEN wdir END) AS mean, stddev_samp(CASE WHEN NOT isnan(wdir) THEN wdir END) AS std, min(CASE WHEN NOT isnan(wdir) THEN wdir END) AS min,
    quantile_cont(CASE WHEN NOT isnan(wdir) THEN wdir END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(wdir) THEN wdir END, 0.5) AS median, quantile_cont(CASE WHEN NOT isnan(wdir) THEN wdir END, 0.75) AS q3, max(CASE WHEN NOT isnan(wdir) THEN wdir END) AS max FROM weather_hourly
UNION ALL SELECT 'wspd' AS measure, count(CASE WHEN NOT isnan(wspd) THEN wspd END) AS count, avg(CASE WHEN NOT isnan(wspd) THEN wspd END) AS mean, stddev_samp(CASE WHEN NOT isnan(wspd) THEN wspd END) AS std, min(CASE WHEN NOT isnan(wspd) THEN wspd END) AS min,
    quantile_cont(CASE WHEN NOT isnan(wspd) THEN wspd END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(wspd) THEN wspd END, 0.5) AS median, quantile_cont(CASE WHEN NOT isnan(wspd) THEN wspd END, 0.75) AS q3, max(CASE WHEN NOT isnan(wspd) THEN wspd END) AS max FROM weather_hourly
UNION ALL SELECT 'pres' AS measure, count(CASE WHEN NOT isnan(pres) THEN pres END) AS count, avg(CASE WHEN NOT isnan(pres) THEN pres END) AS mean, stddev_samp(CASE WHEN NOT isnan(pres) THEN pres END) AS std, min(CASE WHEN NOT isnan(pres) THEN pres END) AS min,
    quantile_cont(CASE WHEN NOT isnan(pres) THEN pres END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(pres) THEN pres END, 0.5) AS median, quantile_cont(CASE WHEN NOT isnan(pres) THEN pres END, 0.75) AS q3, max(CASE WHEN NOT isnan(pres) THEN pres END) AS max FROM weather_hourly
UNION ALL SELECT 'coco' AS measure, count(CASE WHEN NOT isnan(coco) THEN coco END) AS count, avg(CASE WHEN NOT isnan(coco) THEN coco END) AS mean, stddev_samp(CASE WHEN NOT isnan(coco) THEN coco END) AS std, min(CASE WHEN NOT isnan(coco) THEN coco END) AS min,
    quantile_cont(CASE WHEN NOT isnan(coco) THEN coco END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(coco) THEN coco END, 0.5) AS median, quantile_cont(CASE WHEN NOT isnan(coco) THEN coco END, 0.75) AS q3, max(CASE WHEN NOT isnan(coco) THEN coco END) AS max FROM weather_hourly
