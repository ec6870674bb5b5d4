"""Generate random tables that cover the edge cases the schemas allow.

Values are drawn from small pools, so ties, duplicates and key collisions are common. Nullable
columns are often null, and the first value of each pool is a hot key to simulate data skew.
"""

import csv
import io
import json
import random

from scorebook.schemas import MATCH_TABLES, TABLE_SCHEMAS
from tests.support import (
    make_download,
    encode_content,
    timestamp_at_hour,
    make_match_file,
    make_page,
    make_zip,
)

IDS = ["7", "10", "100", "9", "7.v2", "é", *(str(number) for number in range(20, 60))]
TEAMS = ["Ayr", "Bude", "Côte", "ayr", "O'Hare, XI", 'The "B" Side', ""]
PLAYERS = [
    "Ann",
    "ann",
    "Ann ",
    "Zoë K",
    "Zoë  K",
    "O'Dea, Jr",
    "Ｚ",
    "😀",
    "NA",
    "",
    "Bea",
]
PLACES = ["Oval", "Park", " Park ", "North\\East\nEnd", "a\r\nb", "#1", " ", ""]
SEASONS = ["2019", "2018/19", "2017", "2019/20", "2021", ""]
DATE_STRINGS = [
    "2019-05-01",
    "2019-05-02",
    "2001-01-31",
    "2019-02-30",
    "2019-5-1",
    "2019",
    "tbc",
]
RESULTS = ["win", "tie", "draw", "no result", "Win", ""]
MATCH_TYPES = ["ODI", "test", "T20", "it20", "t20 contest", "periodic t20", "other", ""]
MATCH_NUMBERS = ["1", "7", "04", "3.0", "2.9", "final", "2nd", ""]
DISMISSAL_KINDS = ["caught", "bowled", "stumped", "run out", ""]
ARCHIVE_NAMES = ["a.zip", "b.r2.zip", "c.zip", "A.zip", "d.json", "e.zip"]


class RandomDataGenerator(random.Random):
    def pick(self, pool):
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def maybe(self, pool, absent=0.15):
        return None if self.random() < absent else self.pick(pool)

    def some(self, pool, sizes=(2, 2, 2, 2, 2, 2, 0, 1, 3), absent=0.05):
        if self.random() < 0.08:
            return None
        return [self.maybe(pool, absent) for _ in range(self.choice(sizes))]

    def with_repeats(self, rows):
        rows = (
            rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 10)
        )
        self.shuffle(rows)
        return rows


def _random_match(rng):
    teams = rng.some(TEAMS)
    return {
        "match_id": rng.pick(IDS),
        "match_type": rng.pick(MATCH_TYPES),
        "season": rng.maybe(SEASONS),
        "venue": rng.maybe(PLACES),
        "city": rng.maybe(PLACES, 0.3),
        "dates": rng.some(DATE_STRINGS),
        "teams": teams,
        "toss_winner": rng.maybe(teams or TEAMS),
        "toss_decision": rng.maybe(["bat", "field"]),
        "outcome_result": rng.maybe(RESULTS),
        "outcome_winner": rng.maybe([*(teams or []), "Ayr"]),
        "outcome_type": rng.maybe(["runs", "wickets", "innings", ""]),
        "outcome_by": rng.maybe([*range(0, 41), -20, 180]),
        "event_name": rng.maybe(["Cup", "Shield", "cup", ""], 0.3),
        "event_match_number": rng.randrange(-2, 9),
        "balls_per_over": rng.maybe([6, 8]),
        "match_type_number": rng.maybe(range(500)),
        "overs": rng.maybe([50, 20, 90, 0]),
        "gender": rng.maybe(["male", "female"]),
        "officials": rng.maybe([[("umpires", ["U, 1", 'U "2"']), ("tv", [])], []]),
        "player_of_match": rng.some(PLAYERS, (0, 1, 1, 2)),
        "team_type": rng.maybe(["club", "international"]),
    }


def _random_ball(rng):
    runs = rng.maybe([0, 1, 2, 4, 6, 6, -1, 130, 2500])
    extras = rng.maybe([0, 1], 0.05)
    is_wicket = rng.random() < 0.15
    return {
        "match_id": rng.pick([*IDS[:30], "orphan"]),
        "innings": rng.pick([1, 2, 2, 4]),
        "batting_team": rng.maybe(TEAMS),
        "over_number": rng.maybe([0, 1, 2, 3, 4, 9, 19, -3, 5000], 0.05),
        "delivery_in_over": rng.pick([1, 2, 3, 4, 5, 6, 13, 65, -1]),
        "batter": rng.maybe(PLAYERS),
        "bowler": rng.maybe(PLAYERS),
        "non_striker": rng.maybe(PLAYERS),
        "runs_batter": runs,
        "runs_extras": extras,
        "runs_total": rng.maybe([(runs or 0) + (extras or 0)] * 5 + [3]),
        "wicket_kind": rng.maybe(DISMISSAL_KINDS) if is_wicket else None,
        "wicket_player_out": rng.maybe(PLAYERS) if is_wicket else None,
        "wicket_fielders": rng.some(PLAYERS) if is_wicket else None,
    }


def _random_document(rng):
    def random_list(factory, max_size):
        return (
            None
            if rng.random() < 0.1
            else [factory() for _ in range(rng.randint(0, max_size))]
        )

    def make_wicket():
        fielders = random_list(lambda: {"name": rng.maybe(PLAYERS)}, 3)
        return {
            "kind": rng.maybe(DISMISSAL_KINDS),
            "player_out": rng.maybe(PLAYERS),
            "fielders": fielders,
        }

    def make_delivery():
        runs = {name: rng.maybe([0, 1, 4]) for name in ("batter", "extras", "total")}
        players = {
            role: rng.maybe(PLAYERS) for role in ("batter", "bowler", "non_striker")
        }
        return {
            **players,
            "runs": rng.maybe([runs]),
            "wickets": random_list(make_wicket, 2),
        }

    def make_over():
        return {
            "over": rng.maybe([0, 1, 7]),
            "deliveries": random_list(make_delivery, 4),
        }

    margin = rng.maybe(
        [{"runs": 9, "innings": 1}, {"innings": 1, "runs": 9}, {"runs": None}, {}]
    )
    outcome = {
        "result": rng.maybe(RESULTS, 0.6),
        "winner": rng.maybe(TEAMS),
        "by": margin,
    }
    event = {
        "name": rng.maybe(["Cup", "Shield", ""]),
        "match_number": rng.maybe([*MATCH_NUMBERS, 5]),
    }
    info = {
        "match_type": rng.maybe(MATCH_TYPES),
        "season": rng.maybe([*SEASONS, 2019]),
        "venue": rng.maybe(PLACES),
        "city": rng.maybe(PLACES, 0.4),
        "dates": rng.some(DATE_STRINGS, absent=0),
        "teams": rng.some(TEAMS[:3], absent=0),
        "toss": rng.maybe([{"winner": "Ayr", "decision": "bat"}, {}]),
        "outcome": rng.maybe([outcome]),
        "event": rng.maybe([event]),
        "overs": rng.maybe([50] * 20 + ["50", 50.0, 2**31]),
        "officials": rng.maybe([{"umpires": ["U"], "referees": []}, {}]),
        "player_of_match": rng.some(PLAYERS, absent=0),
        "notes": {"overs": "unknown fields do not matter"},
    }
    innings = random_list(
        lambda: {"team": rng.maybe(TEAMS), "overs": random_list(make_over, 3)}, 3
    )
    return {"info": rng.maybe([info], 0.05), "innings": innings}


def _random_content(rng):
    payload = encode_content(_random_document(rng))
    malformed = [
        payload[:-9],
        b" \n",
        b"",
        b"[" + payload + b"]",
        b'{"a": "\xff"}',
        b"{}",
    ]
    return payload if rng.random() < 0.85 else rng.choice(malformed)


def _random_files(rng):
    contents = [_random_content(rng) for _ in range(60)]
    directories = ["", "odis/", "new files/v1.2/"]
    extensions = [".json"] * 8 + [".JSON", ".json.bak"]
    return [
        make_match_file(
            file_id,
            rng.choice(directories)
            + rng.pick([*IDS[:20], "new"])
            + rng.choice(extensions),
            rng.pick(contents),
            at=rng.randrange(40),
        )
        for file_id in range(120)
    ]


def _random_archives(rng):
    def make_content():
        count = rng.randrange(9)
        names = {f"{rng.choice(['', 'm/'])}{rng.pick(IDS)}.json" for _ in range(count)}
        valid_zip = make_zip(
            {
                "m/": b"",
                "README": b"x",
                **{n: _random_content(rng) for n in sorted(names)},
            }
        )
        return rng.choice(
            [valid_zip] * 8 + [valid_zip[:-30], b"", b"not a ZIP file", make_zip({})]
        )

    rows = [
        make_download(n * 3, rng.pick(ARCHIVE_NAMES), make_content(), rng.randrange(4))
        for n in range(25)
    ]
    return rng.sample(rows, len(rows))


def _random_pages(rng):
    def make_anchor():
        href = rng.choice(["/", "../", "./x/", "//cdn.example/", ""]) + rng.pick(
            ARCHIVE_NAMES
        )
        label = rng.pick(["JSON", " <b>JSON</b>&nbsp;", "json", "YAML"])
        return f'<a href="{href}">{label}</a>'

    return [
        make_page(n, rng.maybe(["".join(make_anchor() for _ in range(n))]))
        for n in range(12)
    ]


def _random_export(rng, export_id, table, rows):
    def serialize(name, value):
        if isinstance(value, list):
            return json.dumps(dict(value) if name == "officials" else value)
        return rng.choice([value, float(value)]) if isinstance(value, int) else value

    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(TABLE_SCHEMAS[table].names)
    for row in rng.sample(rows, rng.choice([0, 5, 30])):
        fields = [serialize(name, row[name]) for name in TABLE_SCHEMAS[table].names]
        invalid_fields = [
            "six" if isinstance(field, int) else field for field in fields
        ]
        writer.writerow(
            rng.choice([fields] * 12 + [fields[1:], [*fields, ""], invalid_fields, []])
        )
    return {"export_id": export_id, "table_name": table, "content": buffer.getvalue()}


def generate_edge_case_tables(seed):
    rng = RandomDataGenerator(seed)
    warehouse = {
        table: rng.with_repeats([_random_match(rng) for _ in range(50)])
        + [
            {**_random_match(rng), "match_id": f"{table}-{number}"}
            for number in range(15)
        ]
        for table in MATCH_TABLES.values()
    }
    warehouse["deliveries"] = rng.with_repeats([_random_ball(rng) for _ in range(2500)])
    raw_matches = [
        {**_random_match(rng), "event_match_number": rng.maybe(MATCH_NUMBERS, 0.4)}
        for _ in range(300)
    ]
    exports = [
        _random_export(rng, n, *table)
        for n, table in enumerate([*warehouse.items()] * 3)
    ]
    return {
        **warehouse,
        "raw_matches": rng.with_repeats(raw_matches),
        "match_files": _random_files(rng),
        "match_archives": _random_archives(rng),
        "index_pages": _random_pages(rng),
        "wanted_archives": [
            {"file_name": name} for name in [*ARCHIVE_NAMES[:5], "a.zip", "z.zip"]
        ],
        "fetch_ledger": [
            {"file_name": n, "finished_at": timestamp_at_hour(0)}
            for n in ["A.zip", "A.zip", "y"]
        ],
        "csv_exports": [
            *exports,
            {"export_id": 99, "table_name": "other", "content": "a\n1\n"},
        ],
    }
