"""Change-set operators against a plain Python model on random small inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.operators import changes as ch

OPS = ["update", "UPDATE", " update", "insert", "upsert", "delete", "Delete", "bogus"]
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
PEOPLE_DDL = "id bigint, name string, age int, note string, updated_at timestamp"
CHANGE_DDL = "change_id bigint, batch_id int, id bigint, op string, name string, age int, changed_at timestamp, source string"

ids = st.one_of(st.none(), st.integers(min_value=-2, max_value=6))
people_rows = st.lists(
    st.tuples(ids, st.one_of(st.none(), st.sampled_from(["a", "b", "C "])), st.one_of(st.none(), st.integers(0, 99))),
    max_size=8,
)
messages = st.lists(
    st.tuples(
        ids,
        st.sampled_from(OPS),
        st.one_of(st.none(), st.sampled_from(["n1", "n2", ""])),
        st.one_of(st.none(), st.integers(0, 99)),
        st.integers(0, 3),
        st.integers(0, 2),
    ),
    max_size=14,
)


def _people(spark, rows):
    data = [(i, n, a, f"note{k}", T0 - dt.timedelta(days=1)) for k, (i, n, a) in enumerate(rows)]
    return spark.createDataFrame(data, PEOPLE_DDL)


def _changes(spark, msgs, copies, first=0):
    data = []
    for k, (i, op, name, age, hour, batch) in enumerate(msgs, first):
        row = (100 + k, batch, i, op, name, age, T0 + dt.timedelta(hours=hour), "s")
        data.append(row)
        if k in copies:
            data.append(row)
    return spark.createDataFrame(data, CHANGE_DDL)


def _valid(msgs):
    for k, (i, op, name, age, hour, batch) in enumerate(msgs):
        op_n = op.strip(" ").lower()
        if i is not None and op_n in ("update", "upsert", "insert", "delete"):
            yield dict(change_id=100 + k, id=i, op=op_n, name=name, age=age, at=T0 + dt.timedelta(hours=hour))


def model_apply(people, msgs):
    valid = list(_valid(msgs))
    win, age_src = {}, {}
    for c in valid:
        key = (c["at"], c["change_id"])
        if c["id"] not in win or key > win[c["id"]][0]:
            win[c["id"]] = (key, c)
        if c["op"] != "delete" and c["age"] is not None and (c["id"] not in age_src or key > age_src[c["id"]][0]):
            age_src[c["id"]] = (key, c["age"])
    out = []
    for k, (i, n, a) in enumerate(people):
        w = win.get(i) if i is not None else None
        if w is None:
            out.append((i, n, a, f"note{k}", T0 - dt.timedelta(days=1)))
        elif w[1]["op"] != "delete":
            new_age = age_src[i][1] if i in age_src else a
            out.append((i, w[1]["name"], new_age, f"note{k}", w[1]["at"]))
    present = {i for i, _, _ in people if i is not None}
    for i, (_, c) in win.items():
        if c["op"] in ("insert", "upsert") and i not in present:
            out.append((i, c["name"], age_src[i][1] if i in age_src else None, None, c["at"]))
    return sorted(out, key=repr)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _utc(rows):
    return sorted(
        (tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in rows),
        key=repr,
    )


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(people=people_rows, msgs=messages, copies=st.sets(st.integers(0, 13), max_size=4))
def test_apply_changes_matches_model(spark, people, msgs, copies):
    out = ch.apply_changes(_people(spark, people), _changes(spark, msgs, copies))
    assert _utc(_rows(out)) == model_apply(people, msgs)


@SETTINGS
@given(msgs=messages, copies=st.sets(st.integers(0, 13), max_size=4), cut=st.integers(0, 14))
def test_winner_state_folds_in_any_split(spark, msgs, copies, cut):
    whole = ch.winners_from_state(ch.winner_state(_changes(spark, msgs, copies)))
    first = ch.winner_state(_changes(spark, msgs[cut:], set(), first=cut))
    second = ch.winner_state(_changes(spark, msgs[:cut], copies))
    merged = ch.winners_from_state(ch.merge_winner_states(first, second))
    assert _rows(whole) == _rows(merged)


@SETTINGS
@given(msgs=messages, copies=st.sets(st.integers(0, 13), max_size=4))
def test_latest_change_counts_distinct_valid_rows(spark, msgs, copies):
    out = {r.id: (r.change_id, r.n_changes) for r in ch.latest_change_per_id(_changes(spark, msgs, copies)).collect()}
    expected = {}
    for c in _valid(msgs):
        best, n = expected.get(c["id"], (None, 0))
        key = (c["at"], c["change_id"])
        expected[c["id"]] = (max(best, key) if best else key, n + 1)
    assert out == {i: (k[1], n) for i, (k, n) in expected.items()}


def test_effect_summary_adds_up(spark, data_dir):
    from tablewright.sources import inputs

    folder = f"{data_dir}/odd"
    people, changes = inputs.people(spark, folder), inputs.person_changes(spark, folder)
    s = ch.change_effect_summary(people, changes).first()
    assert s.deleted + s.updated + s.unchanged == people.count()
    assert ch.apply_changes(people, changes).count() == s.updated + s.unchanged + s.inserted


def test_batch_update_source_takes_latest_update_only(spark):
    data = [
        (1, 0, 7, "update", "old", 30, T0, "s"),
        (2, 0, 7, "update", "new", None, T0 + dt.timedelta(hours=1), "s"),
        (3, 0, 7, "upsert", "ignored", 50, T0 + dt.timedelta(hours=2), "s"),
    ]
    target = _people(spark, [(7, "x", 20)])
    out = ch.merge_batch_updates(target, spark.createDataFrame(data, CHANGE_DDL)).select("name", "age").first()
    assert tuple(out) == ("new", 20)
