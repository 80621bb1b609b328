-- needs: silver_tables, gold_tables, scored_features
SELECT avg_precision FROM ap
