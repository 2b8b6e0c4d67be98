"""Every check on small made-up tables: once with sound rows, once with a known fault."""

from clickweave.operators import checks

TYPED = "event_id string, event_type string, campaign_id string"
CHAINS = "impression_event_id string, click_event_id string, conversion_event_id string, campaign_id string"


def found(df):
    return [tuple(r) for r in df.collect()]


def test_orphans_count_rows_not_keys(spark):
    parent = spark.createDataFrame([("a",), ("a",), ("b",)], "id string")
    child = spark.createDataFrame([("a",), ("x",), ("x",), (None,)], "ref string")
    assert found(checks.orphans(child, "ref", parent, "id", "refs")) == [("refs", 3)]
    assert found(checks.orphans(child, "ref", parent, "id", "refs", skip_null=True)) == [("refs", 2)]
    assert found(checks.orphans(child.where("ref = 'a'"), "ref", parent, "id", "refs")) == [("refs", 0)]
    assert found(checks.orphans(child.limit(0), "ref", parent, "id", "refs")) == [("refs", 0)]


def test_chain_campaigns_count_a_chain_once(spark):
    typed = spark.createDataFrame(
        [("c1", "ad_click", "A"), ("v1", "conversion", "A"), ("c2", "ad_click", "B"), ("v2", "conversion", "B"), ("c3", "ad_click", None)], TYPED
    )
    sound = [("i1", "c1", "v1", "A"), ("i3", "c3", None, "A"), ("i4", None, None, "A"), ("i5", None, None, None)]
    faulty = [("i2", "c2", "v2", "A"), ("i6", "c1", None, None)]
    assert found(checks.check_chain_campaigns(spark.createDataFrame(sound, CHAINS), typed)) == [(4, 0)]
    assert found(checks.check_chain_campaigns(spark.createDataFrame(sound + faulty, CHAINS), typed)) == [(6, 2)]


def test_split_conservation(spark):
    tagged = spark.createDataFrame(
        [("e1", "PASS"), ("e1", "PASS"), ("e2", "PASS"), ("", "FAIL: null event_id")], "event_id string, validation_status string"
    )
    deduped = spark.createDataFrame([("e1",), ("e2",)], "event_id string")
    assert found(checks.split_conservation(tagged, deduped)) == [
        ("bronze_equals_valid_plus_dead", 4, 4, True), ("dedup_removes_only", 3, 2, True)
    ]
    lost = checks.split_conservation(tagged, deduped.where("event_id = 'e1'"))
    assert found(lost.where("NOT passed")) == [("dedup_removes_only", 3, 1, False)]


def test_event_conservation(spark):
    events, facts = spark.range(5), spark.range(2)
    sessions = spark.createDataFrame([(3,), (2,)], "event_count int")
    assert found(checks.event_conservation(events, sessions, facts, facts).where("NOT passed")) == []
    short = checks.event_conservation(events, sessions.where("event_count = 3"), facts, facts)
    assert found(short.where("NOT passed")) == [("deduped_equals_session_events", 5, 3, False)]


def test_unique_counts_null_as_a_value(spark):
    keys = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "id string")
    assert found(checks.check_unique(keys, "id", "t")) == [("t", 2, 3, False)]
    assert found(checks.check_unique(keys.distinct(), "id", "t")) == [("t", 0, 0, True)]


def test_fact_rules_each_catch_their_fault(spark):
    sessions, engagement = "duration_seconds int, is_bounce int, event_count int", "completion_rate double, content_id string"
    chains = "time_to_click_seconds int, time_to_conversion_seconds int, conversion_value double, campaign_id string"
    events = "user_id string, ts string, event_id string, gap_seconds int"

    def broken(*tables):
        rows = [spark.createDataFrame(r, s) for r, s in zip(tables, (sessions, engagement, chains, events))]
        return {r.rule: r.violations for r in checks.check_fact_rules(*rows).collect()}

    sound = broken([(0, 1, 1), (9, 0, 2)], [(1.0, "t"), (None, "t")], [(None, None, None, "A")], [("u", "1", "e1", None), ("u", "2", "e2", 1)])
    assert set(sound.values()) == {0} and len(sound) == 9
    faulty = broken([(-1, 1, 2)], [(1.5, None)], [(-1, -1, -1.0, None)], [("u", "1", "e1", None), ("u", "2", "e2", None)])
    assert set(faulty.values()) == {1} and len(faulty) == 9
