"""DuckDB reference SQL for the row counts of two pipeline cycles. The best model can't be determined in SQL."""

from wardlight.plans.inputs_sql import (
    CLEANED_FEED,
    TRAINABLE_HISTORY,
    count_where,
    score_with_forest,
)

CYCLE_COUNTS = f"""
WITH sent AS (SELECT row_no, CAST(ntile(2) OVER (ORDER BY row_no) AS INT) AS cycle_no FROM encounter_feed),
scored AS (
    SELECT row_no, prediction,
        cycle_no = min(cycle_no) OVER (PARTITION BY patient_nbr)
        AND coalesce(patient_nbr NOT IN (SELECT coalesce(patient_nbr, 0) FROM {TRAINABLE_HISTORY}), true) AS is_added
    FROM {score_with_forest(CLEANED_FEED)} JOIN sent USING (row_no)
)
SELECT cycle_no, count(*) AS messages_sent, count(prediction) AS rows_scored,
    {count_where("prediction = 1")} AS predicted_readmissions, {count_where("is_added")} AS rows_added,
    CAST((SELECT count(*) FROM {TRAINABLE_HISTORY}) + sum(rows_added) OVER (ORDER BY cycle_no) AS BIGINT)
        AS history_rows
FROM sent LEFT JOIN scored USING (row_no) GROUP BY cycle_no
"""
