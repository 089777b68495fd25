"""Small test datasets. All names, addresses and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kithgraph.dataset import TABLE_SCHEMAS

START = datetime(2025, 3, 17, tzinfo=timezone.utc)
LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Six users whose expected reports were computed by hand.
SMALL_FRIENDS = ["1\t2,3,4", "2\t1,3,4,10", "3\t1,2", "4\t1,2", "6\t", "10\t2"]
SMALL_PROFILES = [
    "1,Ann,x,1 Oak St,Austin,TX,x,x,x,3/10/1980",
    "2,Bo,x,2 Elm St,Reno,NV,x,x,x,12/5/1990",
    "3,Cy,x,3 Ash St,Salem,OR,x,x,x,6/15/2000",
    "4,Di,x,4 Fir St,Boise,ID,x,x,x,6/16/1970",
    "6,Ed,x,6 Yew St,Provo,UT,x,x,x,1/1/1960",
    "10,Flo,x,10 Bay St,Tampa,FL,x,x,x,2/29/2004",
]


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def write_text(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def with_line_ids(lines: list[str]) -> list[tuple]:
    """Convert lines to rows of an archived export, with non-contiguous line ids."""
    return [
        (3 * index + 1, f"part-{index % 3}.txt", line)
        for index, line in enumerate(lines)
    ]


def arrow_table(schema: str, rows) -> pa.Table:
    fields = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)


def make_df(spark, schema: str, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def write_dataset(folder: Path, **tables: list[tuple]) -> str:
    """Write a dataset to ``folder``. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _dirty_friend_lines(rng: random.Random) -> list[str]:
    groups = [
        range(0, 12),
        range(10, 22),
        range(30, 39),
        [-5, -40, LARGEST_ID, SMALLEST_ID, 2**40, 31, 32],
    ]
    pairs = [
        pair
        for group in groups
        for pair in combinations(group, 2)
        if rng.random() < 0.75
    ]
    pairs += (
        [(100, user) for user in range(60)]
        + [(101, user) for user in range(5, 55)]
        + [(100, 101)]
    )
    pairs += [
        *pairwise([59, 205, 203, 204, 201]),
        (300, 301),
        (310, 311),
        (311, 312),
        (312, 310),
    ]
    adjacency = defaultdict(list)
    for src, dst in pairs:
        adjacency[src].append(dst)
        if rng.random() < 0.9:
            adjacency[dst].append(src)
    adjacency[400], adjacency[401], adjacency[402] = (
        adjacency[3],
        adjacency[3],
        [*adjacency[3][1:], 999],
    )

    lines = []
    for owner, friends in adjacency.items():
        tokens = [str(friend) for friend in rng.sample(friends, len(friends))]
        split_index = rng.randrange(len(tokens)) if rng.random() < 0.3 else 0
        lines.append(f"{owner}\t{','.join(tokens[split_index:])}")
        if split_index:
            lines.append(f"{owner}\t{','.join(tokens[: split_index + 2])}")
    lines += rng.sample(lines, 4) + ["7\t8,9"] * 15
    lines += [
        *[
            "",
            "  ",
            " \t ",
            "user_id\tfriends",
            "# resumed",
            "\t1,2",
            "u7\t1,2",
            "8 1,2",
            "1.0\t2",
        ],
        *[
            "500",
            "501\t",
            "502\t502",
            "503\tx,,-",
            "504\t ",
            "505\t506\t507",
            "9223372036854775808\t1",
        ],
        *[
            " 007 \t +1 ,02,2,7,,x,3.0,1e3,4 5,٣,\x0b6,99999999999999999999,",
            "-0\t1,1,0",
        ],
    ]
    rng.shuffle(lines)
    return lines


def _dirty_profile_lines(rng: random.Random) -> list[str]:
    dates = [
        "6/15/2000",
        "6/16/2000",
        "06/21/1991",
        "6/22/1991",
        "2/29/2004",
        "6/18/2031",
        "1/1/0001",
        "10/10/1582",
    ]
    bad_dates = ["", "unknown", "2/30/1990", "1/5/95", "13/1/1990", "1/1/0000"]
    bad_dates += [" 1/1/1990", "1/1/1990 00:00", "1/1/19901"]

    def make_line(user: int) -> str:
        name = rng.choice(["Ada", "Ada", "Bjørn", "", "C:D", '"Eve"', "null", "Fa y"])
        street = rng.choice(["1 Elm St", "Unit:B", "", "2\tTab Rd", " 3 Ash "])
        state = rng.choice(
            [
                "North",
                "North",
                "North",
                "north",
                "North ",
                "Süd",
                "",
                "",
                "Ｚ",
                "\U0001d400",
            ]
        )
        valid_dob = (
            f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/{rng.randint(1950, 2005)}"
        )
        dob = rng.choice(
            [valid_dob, valid_dob, valid_dob, rng.choice(dates), rng.choice(bad_dates)]
        )
        return f"{user},{name},x,{street},{rng.choice(['Ayr', 'Bree', ''])},{state},x,x,x,{dob}"

    users = [*range(55), 100, 300, 400, 600, -5, LARGEST_ID, SMALLEST_ID]
    lines = [make_line(user) for user in users + rng.choices(users, k=20)]
    lines += [
        f"{user},Émile  Roy,x,9 Twin Way,Ayr,North,x,x,x,3/9/1980"
        for user in (3, 400, *range(700, 714))
    ]
    lines += ["401, ÉMILE ROY ,x,9  twin way,AYR,north ,x,x,x,03/09/1980,extra,fields"]
    return [
        *lines,
        "",
        "user_id,name",
        ",Nobody",
        "id4,Bad",
        "\t4,Tabbed",
        "11",
        "12,Short",
        " 013 ,Pad,x,s,c,South",
    ]


def _dirty_logs(rng: random.Random) -> dict[str, list[tuple]]:
    users = [*range(16), 30, 31, 59, 100, 101, 201, 300, 500, 800, -5, LARGEST_ID]

    def maybe_null(value):
        return None if rng.random() < 0.03 else value

    def make_timestamps() -> tuple[datetime | None, datetime]:
        # Coarse timestamps produce frequent ties and gaps of exactly half an hour, an hour and a day.
        event_time = at(
            minutes=30 * rng.randrange(150), microseconds=rng.choice([0, 0, 0, 1])
        )
        return maybe_null(event_time), event_time + timedelta(
            hours=rng.choice([0, 0, 0, -1, 1, 2, 60])
        )

    def make_event(event_id: int) -> tuple:
        link = rng.choice(
            [(1, 100), (100, 1), (2, 1), *(rng.choices(users, k=2) for _ in range(5))]
        )
        kind = rng.choice(["add"] * 12 + ["remove"] * 6 + ["ADD", None])
        return (event_id, *map(maybe_null, link), kind, *make_timestamps())

    def make_update(update_id: int) -> tuple:
        kind = rng.choice(["upsert"] * 12 + ["delete"] * 3 + ["UPSERT", None])
        record = (
            "Ada",
            rng.choice(["1 Elm St", None, ""]),
            "Ayr",
            rng.choice(["North", "North", "Süd", "", None]),
        )
        dob = rng.choice(["1/2/2010", "7/7/1930", "2/30/1990", None])
        return (
            update_id,
            maybe_null(rng.choice([100, rng.choice(users)])),
            kind,
            *record,
            dob,
            *make_timestamps(),
        )

    def make_request(request_id: int) -> tuple:
        hot_pairs = [(100, 101), (rng.choice(users), 100)]
        pair = rng.choice(
            [*hot_pairs, *(rng.choices([*users, 204, 203], k=2) for _ in range(4))]
        )
        return (request_id, *map(maybe_null, pair), make_timestamps()[1])

    def make_review(review_id: int) -> tuple:
        return (review_id, rng.choice(users), rng.choice([True, False, False, None]))

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, 10) + [rows[3]] * 20

    return {
        "friend_events": with_duplicates([make_event(i) for i in range(400)]),
        "profile_updates": with_duplicates([make_update(i) for i in range(120)]),
        "pair_requests": with_duplicates([make_request(i) for i in range(200)]),
        "account_reviews": [make_review(i) for i in range(40)],
    }


def make_dirty_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate about 100 users with two hubs, cliques, paths and duplicate accounts, with dirty data in every table."""
    rng = random.Random(seed)
    export = {
        "friend_lines": with_line_ids(_dirty_friend_lines(rng)),
        "profile_lines": with_line_ids(_dirty_profile_lines(rng)),
    }
    return export | _dirty_logs(rng)
