-- needs: silver_tables, gold_tables, scored_features
SELECT threshold, tp, fp, precision, recall,
       CASE WHEN 4.0 * precision + recall = 0 THEN 0.0
            ELSE 5.0 * precision * recall / (4.0 * precision + recall) END AS f2
FROM curve_pr
