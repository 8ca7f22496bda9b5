-- Each delivery with the state that all earlier deliveries' messages leave.
WITH messages AS (
    SELECT DISTINCT change_id, id, lower(trim(op, ' ')) AS op, name, age, changed_at FROM person_changes
),
arrivals AS (
    SELECT d.delivery_id, d.change_id, m.id, d.received_at,
        CASE WHEN m.op IN ('update', 'upsert', 'insert', 'delete') THEN {'at': m.changed_at, 'c': m.change_id, 'op': m.op, 'name': m.name} END AS latest,
        CASE WHEN m.op IN ('update', 'upsert', 'insert') AND m.age IS NOT NULL THEN {'at': m.changed_at, 'c': m.change_id, 'age': m.age} END AS given
    FROM change_deliveries d LEFT JOIN messages m USING (change_id)
),
before AS (
    SELECT delivery_id, change_id, id, received_at, max(latest) OVER earlier AS latest, max(given) OVER earlier AS given
    FROM arrivals
    WINDOW earlier AS (PARTITION BY id ORDER BY received_at, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
newest AS (
    SELECT id, name, age, true AS stored FROM people WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) = 1
),
judged AS (
    SELECT b.*, n.name AS stored_name, n.age AS stored_age,
        b.id IS NOT NULL AND CASE
            WHEN latest IS NULL THEN stored IS NOT NULL
            WHEN latest.op = 'delete' THEN false
            ELSE stored IS NOT NULL OR latest.op IN ('insert', 'upsert')
        END AS in_table
    FROM before b LEFT JOIN newest n ON b.id = n.id
)
SELECT delivery_id, change_id, id, received_at, in_table,
    CASE WHEN in_table THEN CASE WHEN latest IS NULL THEN stored_name ELSE latest.name END END AS name,
    CASE WHEN in_table THEN coalesce(given.age, stored_age) END AS age
FROM judged
