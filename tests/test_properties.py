"""Property tests of the column helpers against plain-Python statements of their rules.

Each generated example is a list of values checked in one Spark job.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions.columns import clean_order_status, email_key, phone_key, snake_case

# Generated strings shaped like headers, statuses, phone numbers and e-mail
# addresses, made up for the test.
ASCII = st.text(alphabet=st.sampled_from("abcdeghilnpstABCDEPS -_/.()0123456789"), max_size=14)
STATUS_WORDS = st.sampled_from(["shipped", "SHIPPED", " shipped", "shipping", "ship", "pending", "PENDING ",
                                "pend", "cancelled", "canceled", "Canc", "new", "other", "returned", ""])
STATUSES = st.lists(st.one_of(st.none(), STATUS_WORDS, ASCII), min_size=1, max_size=40)
PHONES = st.lists(st.one_of(st.none(), st.from_regex(r"\+?1?[ (.-]{0,2}[0-9]{0,4}[ ).-]{0,2}[0-9]{0,4}[ .-]?[0-9]{0,4}",
                                                      fullmatch=True)), min_size=1, max_size=40)
EMAILS = st.lists(st.one_of(st.none(), st.from_regex(r"[ ]{0,2}[A-Za-z]{0,3}@?[A-Za-z]{0,3}[ ]{0,2}", fullmatch=True)),
                  min_size=1, max_size=40)


def status_rule(raw):
    if raw is None:
        return "other"
    low = raw.lower()
    for prefix, clean in (("shipp", "shipped"), ("pend", "pending"), ("canc", "cancelled")):
        if low.startswith(prefix):
            return clean
    return "other"


def phone_rule(raw):
    if raw is None:
        return None
    digits = re.sub(r"[^0-9]", "", raw)
    if len(digits) == 11 and digits.startswith("1"):
        digits = digits[1:]
    return digits if len(digits) >= 7 else None


def email_rule(raw):
    if raw is None:
        return None
    key = raw.strip().lower()
    return key or None


def spark_values(spark, values, expression):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expression(F.col("v"))).collect()]


@settings(max_examples=15, deadline=None)
@given(STATUSES)
def test_status_cleaning_follows_its_rule(spark, values):
    assert spark_values(spark, values, clean_order_status) == [status_rule(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(PHONES)
def test_phone_key_follows_its_rule(spark, values):
    assert spark_values(spark, values, phone_key) == [phone_rule(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(EMAILS)
def test_email_key_follows_its_rule(spark, values):
    assert spark_values(spark, values, email_key) == [email_rule(v) for v in values]


@settings(max_examples=200, deadline=None)
@given(ASCII)
def test_snake_case_ignores_case_and_surrounding_space(header):
    name = snake_case(header)
    assert re.fullmatch(r"([a-z0-9]+(_[a-z0-9]+)*)?", name)
    assert snake_case(header.upper()) == name == snake_case(f"  {header}\t")
    assert snake_case(name) == name


BATCHES = st.lists(st.lists(st.tuples(st.sampled_from(["2025-06-01", "2025-06-02", None]), st.sampled_from(["a", "b", None]),
                                      st.integers(0, 9)), max_size=4), min_size=1, max_size=4)


@settings(max_examples=8, deadline=None)
@given(BATCHES)
def test_update_table_reads_back_the_last_value_per_key(spark, batches):
    import datetime as dt
    import tempfile

    from quayside.streaming.orders import DAILY_STATUS, daily_status_table

    table = daily_status_table(tempfile.mkdtemp(prefix="update-table-"))
    expected = {}
    for batch_id, updates in enumerate(batches):
        latest = {(d, s): n for d, s, n in updates}  # one row per key within a batch, as update mode emits
        rows = [(dt.date.fromisoformat(d) if d else None, s, n, float(n)) for (d, s), n in latest.items()]
        table.write_batch(spark.createDataFrame(rows, DAILY_STATUS), batch_id)
        expected.update({(r[0], r[1]): r[2] for r in rows})
    got = {(r.ds, r.order_status): r.orders for r in table.current(spark).collect()}
    assert got == expected
