-- uses: lenient_persons
SELECT id, name, age FROM lenient_persons
