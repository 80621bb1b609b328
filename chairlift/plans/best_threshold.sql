-- needs: silver_tables, gold_tables, scored_features
SELECT threshold, precision, recall, f2 FROM best
