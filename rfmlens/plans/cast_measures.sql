-- cast_measures
-- needs: cast_rows
SELECT * FROM cast_rows
