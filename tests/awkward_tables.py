"""Small test tables of edge-case values. All names, lines and malformed files are synthetic."""

import json
import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MAX_BIGINT = 2**63 - 1
USERS = [None, -MAX_BIGINT - 1, MAX_BIGINT, 0, *range(1, 40), *[7] * 20]
MOVIES = [
    None,
    -MAX_BIGINT - 1,
    MAX_BIGINT,
    MAX_BIGINT - 1,
    2**53 + 1,
    *range(1, 25),
    *[3] * 14,
]
RATINGS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.5,
    5.5,
    0.001,
    1.25,
    3.7,
    2.5000000001,
    4.5,
    4.0,
    4.0,
]
RATINGS += [step / 2 for step in range(11)]
TIMES = [
    None,
    datetime(1, 1, 2, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(9999, 12, 30, 23, 59, 59, 999_999, tzinfo=UTC),
    *(datetime(2025, 1, day, hour, tzinfo=UTC) for day in (1, 2) for hour in (0, 23)),
]

BAD_RATING_LINES = [
    *(
        "",
        "\r",
        " ",
        "userid::movieid::rating::time",
        "1::2::3",
        "1::2::3::4::5",
        "1\t2\t3\t4",
        "1::2::3,5::4",
    ),
    *(
        "1::2::3::4\r\r",
        "1::2::3::4\n",
        "1::2::3::4\n5::6::1::8",
        "1::2::3::4\r5::6::1::8",
        " 1::2::3::4",
    ),
    *(
        "١::2::3::4",
        "1234567890123456789::2::3::4",
        "1::2::.5::4",
        "1::2::NaN::4",
        "x" * 5000,
    ),
]
FILE_NAMES = ["b.dat", "a.dat", "007", "7", "", "_hidden", "x/y: 100%=é.dat"]
TITLES = [
    "",
    " ",
    "\\N",
    '"Open',
    "Añejo, The ",
    "añejo",
    "夜航",
    "𝄞" * 100,
    "￿",
    "a\\b",
    "x" * 101,
    "a_b",
    "c\rd",
]
GENRES = [None, "", "|", "Drama", "Drama|Drama", " Drama |drama", "Comedy||War", "War"]
KEYS = [
    "2",
    "2.0",
    "02",
    "2e0",
    " 2 ",
    "+2",
    "2.",
    "-0",
    "0",
    ".5",
    "-7",
    "9007199254740993",
    "9007199254740992",
    "11",
]
BAD_KEYS = ["", "NaN", "Infinity", "2d", "0x2", "\t2", "two", "2,0", "."]
PAYLOADS = [
    "",
    ", ",
    ", 15",
    ", -3, x, Oslo",
    ", 1.5, , Oslo , 9",
    ", 1234567890123, a, b",
    ", 4, \r, two\nlines",
]

NAMES = [
    None,
    "",
    "  ",
    "Éclair Bar",
    " éCLAIR bar ",
    "Shoe$ Shop",
    "Tea Room",
    "Tea Room",
    "Tea Room",
]
CITIES = [
    None,
    "",
    "  ",
    "Tempe",
    " tempe",
    "South TEMPE",
    "Ürümqi",
    "ÜRÜMQI",
    "Me\nsa",
    "Mesa",
    "St. Io",
]
CATEGORIES = ["Fashion", "Food", "Cafes", "Food", "food", "", "Bars", None]
CENTRES = [
    (40, 50),
    (40, 50),
    (40.9, 50.9),
    (0, 180),
    (89.999, 10),
    (-90, 0),
    (-40, -130),
]
BAD_DEGREES = [None, "", "n/a", "999", "NaN", "40,5", "40d", "-Infinity"]
PATTERNS = [
    None,
    "",
    "(",
    "*a",
    "tempe",
    "^TEMPE$",
    "ürü",
    "(mesa|st. io)",
    "m.?sa",
    "te[a-z]+e",
    "x*",
    r"\bio",
    "q|",
]
MALFORMED_FILES = [
    *(
        "",
        " ",
        "null",
        "7",
        "[]",
        '[{"BusinessRecords": [{}]}]',
        '{"Listings": [{}]}',
        '{"BusinessRecords": []}',
    ),
    *(
        '{"BusinessRecords": {}}',
        '{"BusinessRecords": "[]"}',
        '{"BusinessRecords": null}',
        '{"businessrecords": [{}]}',
    ),
    *(
        '{"BusinessRecords": [{"name": "Cut"}, {"na',
        '{"BusinessRecords": [{}]} and more',
        '{"BusinessRecords": [{}]}]',
    ),
    *(
        '{"BusinessRecords": [{}]}{"BusinessRecords": [{}]}',
        "{'BusinessRecords': [{}]}",
    ),
]


def write_awkward_tables(folder: Path, like: Path) -> None:
    """Write the edge-case tables to `folder`, using the schemas of the matching tables in `like`."""
    for name, rows in _DataGenerator().tables().items():
        _write(folder, like, name, rows)


def write_empty_tables(folder: Path, like: Path) -> None:
    for name in _DataGenerator().tables():
        _write(folder, like, name, [])


def _write(folder: Path, like: Path, name: str, rows: list[tuple]) -> None:
    schema = pq.read_schema(like / f"{name}.parquet")
    random.Random(1).shuffle(rows)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    pq.write_table(table, folder / f"{name}.parquet", row_group_size=200)


class _DataGenerator:
    def __init__(self):
        self.random = random.Random(20)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        pick = self.pick
        inserts = self.numbered(200, lambda: (*self.rating(), pick(TIMES)))
        schemes = ["range", "round_robin"] * 4 + ["Range"]
        fragments = [-1, 12, 99, 3, 3, 3, *range(10)]
        bodies = [*MALFORMED_FILES, *(self.body() for _ in range(12))]
        return {
            "ratings": self.numbered(1503, lambda: (*self.rating(), pick(TIMES))),
            "rating_inserts": inserts + inserts[:20] + inserts[:1] * 100,
            "rating_lines": self.numbered(
                400, lambda: (pick(FILE_NAMES), self.rating_line())
            ),
            "rating_queries": self.numbered(
                150, lambda: (pick(RATINGS), pick(RATINGS))
            ),
            "fragment_rows": [
                (pick(schemes), pick(fragments), pick([None, 1]), 2, pick(RATINGS))
                for _ in range(400)
            ],
            "movies": [
                (pick([*MOVIES, 77]), pick([None, *TITLES]), pick(GENRES))
                for _ in range(50)
            ],
            "movie_lines": self.numbered(70, lambda: (self.movie_line(),)),
            "tagged_lines": self.numbered(160, lambda: (self.tagged_line(),)),
            "businesses": self.numbered(500, lambda: tuple(self.business().values())),
            "business_files": [
                (index - 3, "same.json", body) for index, body in enumerate(bodies)
            ],
            "search_requests": self.numbered(200, self.request),
            "orders": [(key,) for key in range(10)],
            "lineitem": [(pick([1, 1, 2, 99]),) for _ in range(30)],
            "round_robin_rows": [
                (pick([-MAX_BIGINT, 0, 0, 7]), pick(fragments[:9]), *self.rating())
                for _ in range(300)
            ],
        }

    def numbered(self, count, make_row) -> list[tuple]:
        ids = [
            -MAX_BIGINT - 1,
            MAX_BIGINT,
            MAX_BIGINT - 1,
            *self.random.sample(range(-50_000, 50_000), count - 3),
        ]
        return [(row_id, *make_row()) for row_id in ids]

    def rating(self) -> tuple:
        return self.pick(USERS), self.pick(MOVIES), self.pick(RATINGS)

    def rating_line(self) -> str:
        if self.random.random() < 0.3:
            return self.pick(BAD_RATING_LINES)
        rating = self.pick(
            ["0", "1", "1.5", "02.750", "3", "3.5", "4.50", "5", "5.01", "-1", "45"]
        )
        fields = [
            self.pick(["1", "007", "9" * 18]),
            self.pick(["3", "03", "4", "900"]),
            rating,
            "9" * 25,
        ]
        return "::".join(fields) + self.pick(["", "\r"])

    def movie_line(self) -> str:
        movieid = self.pick(
            ["3", "003", "4", "5", "6", "900", "901", "\\N", "", "m3", "1" * 19]
        )
        return self.pick(
            [
                "",
                "4_short",
                *[f"{movieid}_{self.pick(TITLES)}_{self.pick(TITLES[:4])}"] * 8,
            ]
        )

    def tagged_line(self) -> str:
        key = self.pick([*KEYS, *BAD_KEYS, str(self.random.randrange(100, 120))])
        return self.pick(
            [
                "",
                "R",
                "R,2",
                *[f"{self.pick([*'RRSSTr', ' R', ''])}, {key}{self.pick(PAYLOADS)}"]
                * 30,
            ]
        )

    def place(self) -> tuple:
        latitude, longitude = self.pick(CENTRES)
        if self.random.random() < 0.7:
            latitude += self.random.gauss(0, 0.002)
            longitude = (
                longitude
                + self.random.gauss(0, 90 if abs(latitude) > 89 else 0.004)
                + 180
            ) % 360 - 180
        formatted = [
            self.pick([f"{value}", f" {value:+} ", f"{value:.17e}"])
            for value in (latitude, longitude)
        ]
        return tuple(
            self.pick(BAD_DEGREES) if self.random.random() < 0.05 else text
            for text in formatted
        )

    def categories(self, max_count: int) -> list | None:
        return self.pick(
            [
                None,
                *[self.random.choices(CATEGORIES, k=self.random.randint(0, max_count))]
                * 9,
            ]
        )

    def business(self) -> dict:
        latitude, longitude = self.place()
        return {
            "name": self.pick(NAMES),
            "full_address": self.pick(
                [None, " ", "1 A St\nRear", *(f" {n} Ö Rd" for n in range(20))]
            ),
            "city": self.pick(CITIES),
            "state": self.pick([None, "", "az", " AZ"]),
            "categories": self.categories(9),
            "latitude": latitude,
            "longitude": longitude,
        }

    def body(self) -> str:
        overrides = [
            {},
            {},
            {"latitude": 40, "longitude": 50.25},
            {"categories": "Food"},
            {"latitude": [1]},
        ]
        overrides += [
            {"longitude": True, "Name": 1e-30, "é.x": {"a": None}},
            {"categories": {"0": "Food"}},
        ]
        records = [self.business() | self.pick(overrides) for _ in range(12)]
        records += [None, 3, '{"name": "Quoted"}', [{}], {}, records[0]]
        self.random.shuffle(records)
        return json.dumps(
            {"BusinessRecords": records},
            indent=self.pick([None, 1]),
            ensure_ascii=self.pick([0, 1]),
        )

    def request(self) -> tuple:
        kind = self.pick(["city", "nearby", "nearby", "nearby", "Nearby"])
        radius = self.pick(
            [None, math.nan, math.inf, -1.0, 0.0, 0.0, 0.05, 0.2, 100.0, 20_000.0]
        )
        return kind, self.pick(PATTERNS), self.categories(2), *self.place(), radius
