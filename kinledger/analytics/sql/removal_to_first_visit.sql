SELECT date_trunc('quarter', removal_date)::DATE AS quarter_start, is_emergent, count(*) AS episodes,
       count(*) FILTER (wait >= 0) AS visited, count(*) FILTER (wait BETWEEN 0 AND 3) AS within_3_days,
       within_3_days / episodes AS timely_share,
       quantile_cont(wait, 0.5) FILTER (wait >= 0) AS median_wait,
       quantile_cont(wait, 0.9) FILTER (wait >= 0) AS p90_wait
FROM (SELECT *, first_visit_date - removal_date AS wait FROM child_removal_episode WHERE removal_date IS NOT NULL)
GROUP BY 1, 2
