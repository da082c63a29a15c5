"""Edge-case test data: a small catalog, dumps and feeds with nulls, duplicates, ties, cycles, orphans and extreme values.

All data is synthetic, including the corrupted dump text.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from shelfwork.reports.queries import DEFAULT_ASIN
from tests.support import write_tables

INT_MAX = 2**31 - 1

# Includes keys that sort differently by code point than by UTF-16 code unit, or differ only in case or padding.
EDGE_CASE_KEYS = ["", " ", "a", "A", "a ", "é", "￿", "\U0001f600", "#1", "x" * 21]
ASINS = [DEFAULT_ASIN, *EDGE_CASE_KEYS, "c1", *(f"{n:03d}" for n in range(48))]
CUSTOMERS = [None, "shared", *EDGE_CASE_KEYS, *(f"c{n}" for n in range(60))]
GROUPS = [
    "Book",
    "Book",
    "Book",
    "book",
    "Book ",
    "",
    "#Toys, Games",
    'The "Best"',
    "g" * 51,
]
TITLES = [
    "Plain",
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "ü \U0001f600",
]

# Templates for the required, optional and malformed lines of a dump record.
REQUIRED_LINES = {
    "id": ["Id:   {n}", " \tId: {n} extra", "\xa0Id:\x1c{n}"],
    "asin": ["ASIN: {asin}", "ASIN:\t{asin}\x85ignored"],
    "title": [
        "  title: {word}",
        "title:",
        "title:\xa0Id: a discontinued product\x85",
        'title: a,"b"\\ \x85 \xff\x00',
    ],
    "group": ["  group: Book", "\tgroup:Film Disc\t", "group:", "group: " + "g" * 50],
}
OPTIONAL_LINES = [
    *(
        "",
        " \xa0",
        "Title: wrong case",
        "id: 4",
        "201-1-1 short year",
        "2001-100-1 long month",
        "xId: 3",
    ),
    *(
        f"salesrank:{rank}"
        for rank in (
            " {n}",
            " {c1}",
            " 0",
            " -1",
            " +5",
            "",
            " 1 2",
            " \xb2",
            "0" * 22,
            INT_MAX,
        )
    ),
    *(
        "similar: 2 {other} {other2}",
        "similar: 9 {other} {other} nowhere",
        "similar:",
        "similar: x {other}",
    ),
    *(
        "similar:1 {other}",
        "categories: {n}",
        "categories: 1",
        "categories:",
        "categories: " + "1" * 19,
    ),
    *(
        "reviews: total: 3  downloaded: 2  avg rating: 4",
        "reviews: downloaded:",
        "reviews: total: 3",
    ),
    "reviews: downloaded: 1 downloaded: 7",
    "   |Top[{c1}]|{word}[{c2}]|Leaf[{c3}]",
    "|[77]| Spaced \xa0[{c1}] tail|",
    "|a [ed.][99999999999][{c2}]||[99999999999]",
    "|[3][{c3}]",
    "|x\x85y[0000000000{c1}]| [4]|z[2147483647]|w[-1]|v[]",
    "    {day}  customer: {customer}  rating: {rating}  votes:   {n}  helpful:   {c1}",
    "    {day}  customer: {customer}  rating: {rating}  votes:   {c1}  helpful:   {n}",
    "\t{day}\tby\xa0{customer}\tstars\t+{rating}\tv\t-0\tu\t007 (a discontinued product)",
    "0001-01-01 c {customer} r -2147483648 v 2147483647 h 2147483647",
    "1582-10-10 c {customer} r 4 v 3 h 1",
    "2000-2-29 c 12345678901234567890 r 5 v 1024 h 1",
]
MALFORMED_LINES = [
    *(
        "ASIN:",
        "ASIN:glued",
        "ASIN: " + "z" * 21,
        "group: " + "g" * 51,
        "similar: 1 {asin}",
    ),
    *("salesrank: 2147483648", "salesrank: " + "9" * 30),
    *("|", "|[9]", "|no id", "|big[2147483648]|fine[1]", "|huge[" + "9" * 25 + "]"),
    *(
        f"{day} c x r 5 v 1 h 1"
        for day in (
            "2001-2-30",
            "2001-13-1",
            "0000-1-1",
            "2001-1-1T10:00",
            "2001-1-100",
        )
    ),
    *(
        f"2001-1-1 c x r 5 v 1 h {number}"
        for number in ("5.0", "2147483648", "\x011", "+")
    ),
    *("2001-1-1", "2001-1-1 c " + "y" * 21),
]


def generate_dump_lines(
    seed: int, file_names: list[str], fault_rate: float
) -> list[tuple]:
    """Generate rows for a dump line table, injecting faults only into every second file."""
    rng = random.Random(seed)
    asins = [
        DEFAULT_ASIN,
        DEFAULT_ASIN,
        "a",
        "A",
        "é",
        *(f"{n:03d}" for n in range(30, 70)),
    ]
    rows, line_id = [], -1000
    for index, file_name in enumerate(file_names):
        lines = rng.choice(
            [
                [],
                ["# preamble", "ASIN: stray", "2001-1-1 stray", "discontinued product"],
            ]
        )
        for _ in range(rng.randint(12, 25)):
            asin = rng.choice(asins)
            header, *body = (
                rng.choice(REQUIRED_LINES[kind])
                for kind in ("id", "asin", "title", "title", "group")
            )
            body += rng.choices(OPTIONAL_LINES, k=rng.choice([0, 6, 14, 30]))
            if rng.random() < 0.1:
                body += ["note: a discontinued product", rng.choice(MALFORMED_LINES)]
            elif index % 2 and rng.random() < fault_rate:
                header = rng.choice([header, header, header, "Id:"])
                body = body[rng.choice([0, 0, 0, 1, 3]) :] + rng.sample(
                    MALFORMED_LINES, rng.choice([1, 1, 2])
                )
            rng.shuffle(body)
            lines += [
                line.format(**_random_template_values(rng, asin, asins))
                for line in (header, *body)
            ]
        for line in lines:
            line_id += rng.choice([1, 1, 7, 10**9])
            rows.append((line_id, file_name, line))
    rows += [
        (line_id + 1, "no records.txt", "only a preamble"),
        (line_id + 2, "blank.txt", ""),
    ]
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_tables(
        folder,
        dump_line=generate_dump_lines(
            seed, ["b.txt", "B 1+1%20.txt", "a[0].txt"], fault_rate=0
        ),
        delivery_line=generate_dump_lines(
            seed + 1, ["d10", "d9.txt", "D{1}.txt", "d2.txt", "e", "f"], fault_rate=0.7
        ),
        product=[
            (
                3 * n + 1,
                asin,
                rng.choice(TITLES),
                rng.choice(GROUPS),
                40 if asin == DEFAULT_ASIN else _random_sales_rank(rng),
            )
            for n, asin in enumerate(ASINS)
        ],
        category=_generate_categories(rng),
        product_category=[
            (_random_asin(rng) or "gone", rng.choice([7, rng.randint(-2, 62)]))
            for _ in range(300)
        ],
        product_similar=_generate_edges(rng),
        review=_generate_reviews(rng),
        review_feed=_feed(
            rng, lambda: (rng.randint(-30, 120), *_random_review(rng, [None]))
        ),
        product_feed=_feed(
            rng,
            lambda: (
                _random_asin(rng),
                rng.choice([*TITLES, None]),
                rng.choice([*GROUPS, None]),
                _random_sales_rank(rng),
            ),
        ),
        removal_request=[
            (n, _random_asin(rng), rng.choice([None, None, 3, 25, 51, 61, 99]))
            for n in range(14)
        ],
    )


def _random_template_values(rng: random.Random, asin: str, asins: list[str]) -> dict:
    other_asin, other_asin2 = rng.sample(
        [candidate for candidate in asins if candidate != asin], 2
    )
    return {
        "asin": asin,
        "other": other_asin,
        "other2": other_asin2,
        "n": rng.randint(0, 12),
        "word": rng.choice(["Rivers", "rivers", "Ma\xf1ana, Inc."]),
        "day": rng.choice(["2020-1-5", "2020-01-05", "2021-12-31", "2019-7-4"]),
        "customer": rng.choice(["c1", "C1", "\xe9", "c2"]),
        "rating": rng.randint(0, 6),
        **{f"c{level}": rng.randint(1, 90) for level in (1, 2, 3)},
    }


def _random_asin(rng: random.Random) -> str | None:
    return rng.choice(
        [
            DEFAULT_ASIN,
            rng.choice([None, "new1", "new2", "new3", "z" * 22]),
            *rng.sample(ASINS, 4),
        ]
    )


def _random_sales_rank(rng: random.Random) -> int | None:
    return rng.choice([None, 0, -3, 7, 7, INT_MAX, *rng.sample(range(1, 60), 9)])


def _generate_categories(rng: random.Random) -> list[tuple]:
    """Generate categories with a tree, a 20-node chain, a cycle with a branch, a self-loop and a missing parent."""
    parents = {n: rng.choice([None, *range(-1, n)]) for n in range(-1, 20)} | {
        n: n - 1 for n in range(20, 40)
    }
    parents |= {
        50: 51,
        51: 52,
        52: 53,
        53: 54,
        54: 50,
        55: 52,
        56: 55,
        57: 57,
        58: 57,
        59: 999,
        60: 59,
    }
    return [
        (n, rng.choice(["Same", "Same", "a|b[3]", "", *TITLES]), parent)
        for n, parent in parents.items()
    ]


def _generate_edges(rng: random.Random) -> list[tuple]:
    random_edges = {
        (rng.choice(8 * [DEFAULT_ASIN] + ASINS[:30]), rng.choice([*ASINS[:30], "gone"]))
        for _ in range(80)
    }
    chain = rng.sample(ASINS[30:55], 25)
    edges = (
        random_edges
        | set(zip(chain, chain[1:]))
        | {("gone", "a"), ("a", "a"), (ASINS[-1], "gone")}
    )
    return sorted(random_edges)[::10] + sorted(edges)


def _random_review(rng: random.Random, edge_case_dates: list) -> tuple:
    review_date = date(2023, 11, 1) + timedelta(
        days=rng.choice([0, 0, 30, 31, 61, 61, rng.randint(-400, 200)])
    )
    return (
        _random_asin(rng),
        rng.choice(["shared", rng.choice(CUSTOMERS[:20]), rng.choice(CUSTOMERS)]),
        rng.choice([review_date] * 20 + edge_case_dates),
        rng.choice(
            [1, 2, 3, 4, 4, 5, 5, 5, rng.choice([None, None, 0, -7, 10, INT_MAX])]
        ),
        rng.choice([None, 0, -1, 1, 3, 3, 7, 8, 10**8]),
        rng.choice([None, 0, 1, 1, 2, 3, 9, -4]),
    )


def _generate_reviews(rng: random.Random) -> list[tuple]:
    reviews = [
        _random_review(rng, [date(1969, 12, 31), date(1500, 2, 28)]) for _ in range(900)
    ]
    edition_reviews = [
        (f"{row[0]}-{suffix}", *row[1:])
        for row in reviews
        for suffix in "xy"
        if row[0] in ASINS[12:16]
    ]
    return [
        (2 * n - 10, *row)
        for n, row in enumerate(reviews + reviews[:40] + edition_reviews[1:])
    ]


def _feed(rng: random.Random, make_payload) -> list[tuple]:
    """Generate events around a daylight saving transition, with duplicates and boundary values for each time threshold."""
    microsecond = timedelta(microseconds=1)
    day = timedelta(days=1)
    delays = [0 * day] * 5 + [day, day + microsecond, 20 * day, -9 * day]
    events = []
    for _ in range(260):
        offset = rng.choice([0, 0, 0, 1, 7, 14, 22]) * day + timedelta(
            minutes=30 * rng.randint(0, 8)
        )
        event_time = datetime(2025, 3, 9) + offset + rng.choice([0, 0, 1]) * microsecond
        events.append((event_time + rng.choice(delays), event_time))
    rows = [
        (n, event_time, received_at, *make_payload())
        for n, (received_at, event_time) in enumerate(sorted(events))
    ]
    rows += rows[::9] + 20 * rows[5:6]
    rng.shuffle(rows)
    return rows
