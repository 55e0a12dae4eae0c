"""Generate a small edge-case dataset with skewed keys: one key in each table holds a third of the rows.

All data is synthetic, including the deliberately corrupted lines.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ranksmith.sources.tables import SCHEMAS, get_table_path

NAN, INF = float("nan"), float("inf")

# One hour before daylight saving time starts in New York, to expose any dependence on the session time zone.
EPOCH = datetime(2025, 3, 9, 1, 0)

WORDS = [
    "the",
    "the",
    "the",
    "river",
    "River",
    "stone",
    "harbor",
    "very",
    "café",
    "über",
    "глодан",
    "漢字",
    "=",
    ", -",
    "3.14",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "\t(x) ",
    "end. \r",
    "very very very",
    "cafe\u0301 🙂🙂 a\x0bb\x0c.",
    '##### "quoted"\t\t; #',
    "a\u2028b\u0085c",
]
FILE_NAMES = [
    "a b.txt",
    "a+b.txt",
    "a%20b.txt",
    "100%.txt",
    "#x=1.html",
    "ü.TXT",
    "🙂",
    "￮",
    "q?[1]*{a,b}",
    "t:1",
]
TITLES = [f"P{number}" for number in range(12)] + ["p1", "🙂", "￮"]


def write_data_folder(folder, tables):
    """Write ``{name: rows}`` to ``folder`` as Parquet tables. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        random.Random(name).shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows, schema), get_table_path(folder, name))
    return str(folder)


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    queries = [
        None,
        "",
        " ",
        "river  river ",
        "River",
        "very very",
        "the river stone",
        "=",
        ", -",
        "nowhere the",
        "a\tb",
    ]
    queries += ["harbor", "harbor", "wraps over three lines .", "the " * 5]
    return {
        "documents": list(
            enumerate(
                [*EDGE_CASE_TEXTS, "a\r\n b\rc \n\n.", "a\r\n b\rc \n\n."], start=-2
            )
        ),
        "corpus_lines": _generate_corpus_lines(rng),
        "corpus_topics": [
            (
                rng.choice([*FILE_NAMES, "gone", "empty"]),
                rng.choice(["law", "Law", "", None]),
            )
            for _ in range(25)
        ],
        "corpus_changes": _generate_events(
            rng,
            lambda: (
                _choose_skewed_key(rng, "big", [*FILE_NAMES[:5], "new", "newer"]),
                rng.random() < 0.3,
                _random_body(rng),
            ),
        ),
        "saved_queries": list(enumerate(queries)),
        "search_log": _generate_events(
            rng, lambda: (_choose_skewed_key(rng, "the", queries),)
        ),
        "wiki_dump": _generate_wiki_dump(rng),
        "wiki_edits": _generate_events(
            rng,
            lambda: (
                _choose_skewed_key(rng, "Hub", [*TITLES[:6], " P7", "New"]),
                rng.random() < 0.3,
                _random_edit_body(rng),
            ),
        ),
        "xy_lines": _generate_xy_lines(rng),
        "observations": _generate_observations(rng),
        "application_lines": _generate_application_lines(rng),
        "applications": [
            _random_application(rng, case_id) for case_id in range(-20, 130)
        ],
        "application_updates": _generate_events(
            rng,
            lambda: (
                _choose_skewed_key(rng, 7, range(110, 150)),
                *_random_case_fields(rng, unseen=True),
            ),
        ),
    }


def _choose_skewed_key(rng, hot_key, other_keys):
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _assign_line_numbers(files):
    """Assign line numbers with increasing gaps, so that even a short file spans many line-number blocks."""
    return [
        (name, 1 + index**3, line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _generate_events(rng, make_payload):
    """Generate events with tied timestamps, late and out-of-order arrivals, and duplicate deliveries."""
    events = []
    for event_id in range(45):
        received_at = EPOCH + timedelta(minutes=30 * event_id)
        event_time = received_at - timedelta(
            minutes=rng.choice([0, 30, 60, 60, 90, 600, 5000])
        )
        events += [(event_id, *make_payload(), event_time, received_at)] * rng.choice(
            [1, 1, 1, 2]
        )
    return events


def _random_line(rng):
    return " ".join(rng.choices(WORDS, k=rng.randint(1, 6)))


def _random_body(rng):
    return rng.choice(
        [
            None,
            "",
            *(f"{_random_line(rng)}\r\n{_random_line(rng)}\nnowhere" for _ in range(6)),
        ]
    )


def _generate_corpus_lines(rng):
    files = {
        name: [_random_line(rng) for _ in range(6)] + rng.sample(EDGE_CASE_TEXTS, 3)
        for name in FILE_NAMES
    }
    files["big"] = [_random_line(rng) for _ in range(38)] + [
        "it Wraps",
        None,
        "",
        "over\r",
        "three lines",
        ". very",
        "very",
    ] * 2
    return _assign_line_numbers(
        {
            **files,
            "empty": [None],
            "blank": ["", "\r"],
            "copy": files["a b.txt"],
            "odd": EDGE_CASE_TEXTS,
        }
    )


def _links(rng):
    edge_case_targets = [
        "",
        "Missing",
        " P1 ",
        "P2|label",
        "P3#part",
        "R1",
        "R3|x",
        "L1",
        "F|c [[P4",
        "#top",
        "a][[]b",
    ]
    return " ".join(
        f"{_random_line(rng)} [[{_choose_skewed_key(rng, 'Hub', TITLES + edge_case_targets)}]]"
        for _ in range(rng.randint(0, 7))
    )


def _random_edit_body(rng):
    return rng.choice(
        [None, "", "[[two\nlines]] [[open", *(_links(rng) for _ in range(5))]
    )


def _generate_wiki_dump(rng):
    def format_page(title, body):
        return f'<page><title>{title}</title> <text xml:space="preserve">{body}</text> [[Outside]]</page>'

    redirects = {
        "R1": "R2",
        "R2": " R3#part",
        "R3": "P5|label",
        "R4": "Missing",
        "L1": "L2",
        "L2": "L3",
        "L3": "L2",
        "S": "S",
    }
    page_lines = [
        format_page(_choose_skewed_key(rng, "Hub", TITLES), _links(rng))
        for _ in range(30)
    ]
    page_lines += [
        format_page(title, f"#reDirect [[]] [[{target}]] [[P1]]")
        for title, target in redirects.items()
    ]
    page_lines += [
        format_page(f"To{number}", "#REDIRECT [[R1]]") for number in range(12)
    ]
    page_lines += [
        format_page(f"C{number}", f"[[{f'C{number - 1}' if number else 'Hub'}]]")
        for number in range(9)
    ]
    edge_case_lines = [
        None,
        "",
        " \t\x01\r",
        "<title>Cut</title> <text>[[P1]]",
        "<text>[[P1]]</text>",
        "<TITLE>x</TITLE><text>y</text>",
    ]
    edge_case_lines += [
        "<title></title><text>x</text>",
        "<title></title></title><text></text>",
        "<text>[[P2]]</text><title>Late</title>\r",
    ]
    edge_case_lines += [
        format_page("\t P1 ", "HARBOR [[P1]] [[P1]] [[open"),
        format_page(" ", "[[P3]]"),
        format_page("Alone", "harbor"),
        format_page("R1", "[[P9]]"),
    ]
    edge_case_lines += [
        format_page("P2", "#REDIRECT [[P3]]"),
        format_page("Bare", "#REDIRECT"),
        format_page("Sp", " #REDIRECT [[P3]]"),
        format_page("U\u2028", "[[V\u0085]]"),
    ]
    return _assign_line_numbers(
        {"dump a": page_lines, "dump b": edge_case_lines + page_lines[:2]}
    )


def _generate_xy_lines(rng):
    def generate_lines(count, make_features):
        rows = [make_features() for _ in range(count)]
        return [
            ",".join(map(repr, [1 + sum(row) + rng.gauss(0, 1), *row])) for row in rows
        ]

    malformed_lines = [
        None,
        "",
        " \t\r",
        "y,x",
        "1,NaN",
        "1,1e999",
        "1;2",
        "1,",
        "1,2,3",
        "7",
        "0x1,2",
        "1d,2",
        "١,2",
        ".,1",
    ]
    return _assign_line_numbers(
        {
            "line fit": [
                *generate_lines(60, lambda: [rng.gauss(0, 1)]),
                *malformed_lines,
                " +1. ,\t.5E-1\r",
                "1,2",
                "1,2",
            ],
            "wide": generate_lines(30, lambda: [rng.gauss(0, 1) for _ in range(17)]),
            "far": generate_lines(
                20, lambda: [25000 + rng.gauss(0, 1), 1e-4 * rng.gauss(0, 1)]
            ),
            "twins": generate_lines(10, lambda: [rng.gauss(0, 1)] * 2),
            "stuck": generate_lines(10, lambda: [0.1, rng.gauss(0, 1)]),
            "tied": ["1,2,3", "4,5,7", "1,2", "3,5"],
            "short": ["1,2,3", "2,5,1"],
            "junk": ["a,b"],
            "empty": [None],
        }
    )


def _generate_observations(rng):
    rows = []
    for obs_id in range(-30, 190):
        series = _choose_skewed_key(rng, 1, [None, 2, 2, 3, 3, 4, 4, 10 + obs_id % 9])
        x = [
            rng.gauss(10, 2),
            0.0,
            rng.gauss(0, 1),
            rng.gauss(1000, 5),
            rng.gauss(0, 0.01),
            rng.gauss(3, 1),
        ]
        x[1] = 2 * x[0] + (0 if series == 3 else rng.gauss(0, 0.5))
        x[5] = 0.1 if series == 4 else x[5]
        values = [sum(x) + rng.gauss(0, 1) + rng.choice([0] * 20 + [80]), *x]
        if rng.random() < 0.15:
            values[rng.randrange(7)] = rng.choice([None, NAN, INF, -INF])
        observed_at = rng.choice(
            [None, EPOCH, EPOCH, datetime(2025, 1, 31, 23, 59), datetime(2025, 2, 1)]
        )
        rows.append(
            (
                obs_id,
                series,
                datetime(2024, 12, 31, 22) if obs_id > 186 else observed_at,
                *values,
            )
        )
    return rows


def _random_case_fields(rng, unseen=False):
    status = rng.choice(
        [
            "CERTIFIED",
            "CERTIFIED",
            "CERTIFIED",
            "CERTIFIED-WITHDRAWN",
            "DENIED",
            "certified",
            "",
            None,
        ]
    )
    soc = _choose_skewed_key(
        rng,
        "eng",
        ["Eng", "eng ", "", None, "0", "🙂", "￮", f"rare{rng.randrange(30)}"]
        + ["novel"] * unseen,
    )
    wage = rng.choice(
        [
            None,
            NAN,
            INF,
            -5.0,
            0.0,
            99999.99,
            100000.0,
            180000.0,
            *(rng.uniform(1e4, 2e5) for _ in range(12)),
        ]
    )
    return (
        status,
        soc,
        wage,
        rng.choice(["CA", "CA", "NY", "eng", "", None] + ["XX"] * unseen),
    )


def _random_application(rng, case_id):
    status, soc, wage, state = _random_case_fields(rng)
    year = rng.choice([None, 2019, 2020, 2020, 2022, 2024])
    return (
        case_id,
        status,
        rng.choice([None, "ACME"]),
        soc,
        "JOB",
        rng.choice([None, True]),
        wage,
        year,
        "TOWN",
        state,
    )


def _generate_application_lines(rng):
    def random_csv_line():
        status, soc, wage, state = (
            "" if value is None else value for value in _random_case_fields(rng)
        )
        return f'{status},"ACME, ""THE"" CO",{soc},JOB {rng.randrange(99)},Y,{wage},2020,TOWN,{state}'

    edge_cases = [
        None,
        "",
        " \t",
        "\r",
        "CASE_STATUS,EMPLOYER",
        " CASE_STATUS",
        "12 rows",
        'DENIED,"open,x,j,Y,1,2020,T,CA',
    ]
    edge_cases += [
        'DENIED,a"b,x,j,Y,1,2020,T,CA',
        'DENIED,"a"b,x,j,Y,1,2020,T,CA',
        'DENIED,a,x,j,Y,"85,000",2020,T,CA',
    ]
    edge_cases += [
        '"DENIED",a,"x, ""y""",j,Y," 1e5\t",2020,T,""\r',
        ",,,,,1,,,",
        ",,,,,1,,",
        'DENIED,a,x,j,Y,1,2020,T,CA,"',
    ]
    edge_cases += [
        "DENIED,a,x,j,Y,1e999,2020,T,CA,extra",
        'CERTIFIED,a,x,"' + 'long ""title"", ' * 2000 + '",Y,.5,2020,T, CA',
    ]
    return _assign_line_numbers(
        {
            "2020.csv": [random_csv_line() for _ in range(90)] + edge_cases,
            "2021 b.csv": [random_csv_line()] * 3 + edge_cases,
        }
    )
