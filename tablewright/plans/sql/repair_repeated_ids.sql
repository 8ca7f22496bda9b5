-- people with one row per id, the newest; rows without an id all stay.
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST, balance DESC NULLS LAST,
      note DESC NULLS LAST, tags DESC NULLS LAST, address DESC NULLS LAST) AS place
  FROM people
)
SELECT id, name, age, balance, tags, address, updated_at, note FROM r WHERE id IS NULL OR place = 1
