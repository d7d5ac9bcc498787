"""Cart reminders over several micro-batches with late events, buyer scores, and months replaced by corrected exports. All events are made up."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.operators import buyers
from cartwheel.operators.cleaning import clean_events
from cartwheel.plans import backfill
from cartwheel.plans.silver import CLEAN_TABLE
from cartwheel.plans.warehouse import RAW_TABLE
from cartwheel.schema import CLEAN_SCHEMA, RAW_FIELDS, RAW_SCHEMA
from cartwheel.sources.lake import Lakehouse
from cartwheel.streaming import monitors, reminders

START = dt.datetime(2025, 1, 6, 12)


def event(hours, kind, product="p", user="u", price="2.50", session="s"):
    return (START + dt.timedelta(hours=hours), kind, product, "1", "a", None, "x", Decimal(price), user, session)


def expected(rows):
    """Reminders by a plain search through all events."""
    day, latest, found = dt.timedelta(hours=24), max(r[0] for r in rows), set()
    for time, kind, _, _, _, _, _, _, user, _ in rows:
        mine, end = [r for r in rows if r[8] == user], time + day
        if kind != "cart" or end > latest or any(
                time < r[0] <= end and r[1] == "cart" or time <= r[0] <= end and r[1] == "purchase" for r in mine):
            continue
        for product in {r[2] for r in mine}:
            carts = [(r[0], r[7]) for r in mine if r[1:3] == ("cart", product) and r[0] <= time]
            if carts and not any(r[2] == product and r[1] in ("purchase", "remove_from_cart") and max(carts)[0] <= r[0] <= end for r in mine):
                found.add((user, end, product, max(carts)[1]))
    return found


def test_reminders_follow_late_events_of_any_batch(spark, scratch_dir):
    pick = random.Random(5)
    kinds = ["cart", "cart", "view", "remove_from_cart", "purchase"]
    rows = [event(pick.randrange(0, 400, 4), pick.choice(kinds), pick.choice("abc"), pick.choice(["", "u1", "u2", "u3", "u4"]),
                  pick.choice(["1.00", "2.00"])) for _ in range(120)]
    rows += [event(0, "cart", user="edge"), event(24, "remove_from_cart", "other", "edge"), event(0, "cart", user="again"), event(24, "cart", user="again")]
    # Bought late in the log but early in time: the reminder of an earlier batch is withdrawn.
    batches = [[event(0, "cart", user="late"), *rows[:60]], rows[60:], [event(3, "purchase", user="late")]]
    root = tempfile.mkdtemp(dir=scratch_dir)
    for number, batch in enumerate(batches, 1):
        spark.createDataFrame(batch, CLEAN_SCHEMA).write.mode("append").parquet(f"{root}/clean")
        reminders.follow(monitors.clean_table_stream(spark, f"{root}/clean"), f"{root}/reminders", f"{root}/checkpoint")
        got = [tuple(r) for r in reminders.due(spark, f"{root}/reminders").collect()]
        want = expected([r for part in batches[:number] for r in part])
        assert len(got) == len(want) and set(got) == want
        assert ("late" in {user for user, *_ in got}) == (number < 3)


def test_buyers_are_scored_from_earlier_events_alone(spark):
    # Those with carts buy in the next month, in the month to learn from and in the one to predict.
    rows = [event(24 * day, "cart" if n % 2 else "view", user=f"u{n}") for day in (0, 30) for n in range(40)]
    rows += [event(24 * day, "purchase", user=f"u{n}") for day in (15, 45) for n in range(1, 40, 2)]
    last = [event(24 * 61, "view", user="new")]
    score = lambda rows: {r.user_id: (r.as_of, r.score) for r in buyers.likely_next_buyers(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()}
    got = score(rows + last)
    assert set(got) == {f"u{n}" for n in range(40)} and {as_of for as_of, _ in got.values()} == {dt.date(2025, 2, 6)}
    assert min(got[f"u{n}"][1] for n in range(1, 40, 2)) > max(got[f"u{n}"][1] for n in range(0, 40, 2))
    later = score([r for r in rows if r[0] < START + dt.timedelta(days=40)] + last)
    assert all(abs(later[user][1] - value) < 1e-9 for user, (_, value) in got.items())
    assert score([]) == {} and {value for _, value in score([event(0, "view"), *last]).values()} == {0.5}


def test_a_corrected_month_replaces_the_old_one_once(spark, scratch_dir):
    def line(time, price, kind="purchase"):
        return f"{time} UTC,{kind},p1,10,a.b,acme,{price},u1,s1"

    folder = tempfile.mkdtemp(dir=scratch_dir)
    lake = Lakehouse(spark, tempfile.mkdtemp(dir=scratch_dir))
    old = [line("2025-02-28 23:59:59", "1.00"), line("2025-03-01 00:00:00", "2.00"), line("2025-03-31 10:00:00", "3.00"), line("2025-03-32 10:00:00", "4.00")]
    backfill.build_tables(lake, spark.createDataFrame([tuple(x.split(",")) for x in old], RAW_SCHEMA))
    sales = lambda: {str(r.date_key): (float(r.gmv_before), float(r.gmv_after), r.orders_before, r.orders_after)
                     for r in backfill.replace_month(lake, folder, "2025-03").collect()}
    assert sales()["2025-03-01"] == (2, 2, 1, 1)  # no file yet
    with open(os.path.join(folder, "2025-Mar.csv"), "w", encoding="utf-8") as file:
        file.write("\n".join([",".join(RAW_FIELDS), line("2025-03-01 00:00:00", "2.50"), line("2025-04-01 00:00:00", "9.00"), "bad line"]) + "\n")
    assert sales() == {"2025-02-28": (1, 1, 1, 1), "2025-03-01": (2, 2.5, 1, 1), "2025-03-31": (3, 0, 1, 0)}
    places = [lake.location(name) for name in (RAW_TABLE, CLEAN_TABLE, "fact_daily_performance")]
    assert sales() == {"2025-02-28": (1, 1, 1, 1), "2025-03-01": (2.5, 2.5, 1, 1)}
    assert places == [lake.location(name) for name in (RAW_TABLE, CLEAN_TABLE, "fact_daily_performance")]
    assert lake.read(RAW_TABLE).filter(F.col("event_time").startswith("2025-03-32")).count() == 1
    assert (lake.read(backfill.OTHER_MONTHS).count(), lake.read(backfill.REJECTED_LINES).count()) == (1, 1)


def test_a_corrected_month_cleans_only_rows_that_it_can_change(spark, scratch_dir, monkeypatch):
    def lines(user, month, events, kind="view"):
        return [f"2025-{month}-0{1 + i // 60} 10:00:{i % 60:02d} UTC,{kind},p1,10,a.b,acme,1.00,{user},{user}-s" for i in range(events)]

    # Two bots and a session of carts alone, each listed on one side of the correction only, and a shopper who never is.
    stay = lines("once", "02", 60) + lines("now", "02", 60) + lines("carts", "02", 40, "cart") + lines("shopper", "02", 5) * 2
    old, new = lines("once", "03", 60) + lines("carts", "03", 20, "cart"), lines("now", "03", 60) + lines("carts", "03", 1)
    folder, lake = tempfile.mkdtemp(dir=scratch_dir), Lakehouse(spark, tempfile.mkdtemp(dir=scratch_dir))
    raw = lambda rows: spark.createDataFrame([tuple(x.split(",")) for x in rows], RAW_SCHEMA)
    backfill.build_tables(lake, raw(stay + old))
    with open(os.path.join(folder, "2025-Mar.csv"), "w", encoding="utf-8") as file:
        file.write("\n".join([",".join(RAW_FIELDS), *new]) + "\n")
    cleaned, clean = [], backfill._cleaned
    monkeypatch.setattr(backfill, "_cleaned", lambda rows, *lists: cleaned.append(rows.count()) or clean(rows, *lists))
    backfill.replace_month(lake, folder, "2025-03")
    assert sorted(lake.read(CLEAN_TABLE).collect()) == sorted(clean_events(raw(stay + new)).collect())
    assert {r.user_id for r in lake.read(CLEAN_TABLE).collect()} == {"once", "carts", "shopper"}
    assert cleaned == [60 + 60 + 40 + len(new)]
