-- uses: lenient_persons
SELECT * FROM lenient_persons WHERE id IS NOT NULL AND age IS NOT NULL
