-- uses: person_typed_load
SELECT row_number() OVER (ORDER BY age DESC, id, name) AS place, id, name, age
FROM person_typed_load
WHERE age > 30
