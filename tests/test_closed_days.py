"""Report days are published once, whatever batches their deliveries come in."""

import datetime as dt
import random
from panelspark.streaming.closed_days import ClosedDays, start_closed_days, stream_closed_report_days
from panelspark.streaming.reports import run_until_caught_up

FIRST = dt.date(2023, 1, 25)
HEADER = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"


def made_up_deliveries():
    """Files of two desks, mostly in the order of their days, some again later, one of them without lines."""
    rng = random.Random(5)
    order = sorted(range(25), key=lambda d: d + rng.choice([0, 0, 0, 3])) * 2 + [rng.randrange(25) for _ in range(12)]
    out = []
    for number, (day, desk) in enumerate((d, desk) for d in order[:25] + order[50:] for desk in ("desk1", "desk2") if rng.random() < 0.9):
        lines = [f"p{i},{rng.choice(['A', 'B', ''])},1/25/2023 10:00,{rng.randrange(99)},{i},1" for i in range(0 if number == 3 else 3)]
        name = (FIRST + dt.timedelta(day)).strftime("%m-%d-%Y")
        out.append((number, f"daily_reports/{desk}/{name}.csv", "\n".join([HEADER, *lines]) + "\n"))
    return out


def by_hand(deliveries):
    newest, timely, late = {}, {}, []
    for number, path, content in deliveries:
        desk, day = path.split("/")[1], dt.datetime.strptime(path[-14:-4], "%m-%d-%Y").date()
        if desk in newest and (newest[desk] - day).days > 7:
            late.append((path, day, number))
        else:
            timely[path] = (desk, day, number, content)
        newest[desk] = max(day, newest.get(desk, day))
    rows = []
    for path, (desk, day, number, content) in timely.items():
        if (newest[desk] - day).days > 7:
            sums = {}
            for line in content.splitlines()[1:]:
                _, country, _, confirmed, deaths, recovered = line.split(",")
                total = sums.setdefault(country or None, [0, 0, 0])
                for i, value in enumerate((confirmed, recovered, deaths)):
                    total[i] += int(value)
            rows += [(path, country, day, number, *total) for country, total in sums.items()]
    return sorted(rows, key=str), sorted(late)


def test_published_days_do_not_depend_on_batches(spark, tmp_path):
    deliveries = made_up_deliveries()
    expected, late = by_hand(deliveries)
    assert expected and late
    for cuts in ([len(deliveries)], [7, 8, 20, len(deliveries)]):
        folder, start, before = tmp_path / str(len(cuts)), 0, set()
        for i, stop in enumerate(cuts):
            spark.createDataFrame(deliveries[start:stop], "delivery long, path string, content string").coalesce(1).write.parquet(
                f"{folder}/landing/{i}")
            run_until_caught_up(start_closed_days(spark, f"{folder}/landing/*", f"{folder}/table", f"{folder}/checkpoint"))
            table = ClosedDays(spark, f"{folder}/table")
            now = set(map(tuple, table.published().collect()))
            assert before <= now  # what is published stays
            start, before = stop, now
        assert sorted(map(tuple, table.published().collect()), key=str) == expected
        assert sorted(map(tuple, table.late().collect())) == late


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path):
    deliveries = made_up_deliveries()
    table = ClosedDays(spark, str(tmp_path))
    halves = [spark.createDataFrame(part, "delivery long, path string, content string") for part in (deliveries[:30], deliveries[30:])]
    for batch_id in (0, 0, 1, 1):
        table.add_batch(halves[batch_id], batch_id)
    assert sorted(map(tuple, table.published().collect()), key=str) == by_hand(deliveries)[0]
