"""Generate small synthetic test tables with far more data quality issues than real data.

Values cover every rule boundary, one hot key accounts for about a third of each log, the reporting
hierarchy contains forks and cycles, and files and payloads are deliberately malformed.
"""

import json
import random
import unicodedata
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from perkmill.sources.schemas import TABLES
from tests.support import arrow_table, utc

NAN, INF = float("nan"), float("inf")
HOT_ID = 0
IDS = [-7, *range(1, 40), 2**62]
SALARIES = [
    None,
    *map(Decimal, "0 -100.10 0.01 0.10 30002.50 30000.30 41234.56 3660 1e12".split()),
]
DECOMPOSED_BIKE = unicodedata.normalize("NFD", "Vélo")
MODES = [
    *["Marche/running", "Vélo/Trottinette/Autres"] * 5,
    *(
        "Marche",
        "Vélo",
        "VÉLO",
        "velo",
        DECOMPOSED_BIKE,
        " MARCHE/RUNNING\xa0",
        "Voiture",
    ),
    *("marche/running ou velo", "Marche / running", "", " \t ", None),
]
DISTANCES = [
    None,
    NAN,
    INF,
    -INF,
    -1.0,
    -0.0,
    0.0,
    3.5,
    3.5,
    15.0,
    15.01,
    25.0,
    25.01,
    50.0,
    8e3,
]
ADDRESSES = [
    *(
        "1 rue A, 01000 Ici",
        "2 rue B, 02000 Là",
        "BP 01000, 03000 Loin",
        "tél 0102030405",
    ),
    *('"Le Clos"; bât. 2\n04000 Nulle part', "02000\r\n123456", "99999", "", None),
]
SPORTS = [
    *["Vélo", "Marche", "Course à pied"] * 4,
    *("Yoga", "VÉLO", DECOMPOSED_BIKE, " Vélo\xa0", "", " ", "NA", None, None),
]
TEXTS = [
    *(
        None,
        "",
        "NA",
        " padded ",
        'a, "b"',
        '"',
        "back\\slash\\",
        "l1\nl2\n\nl4",
        "cr\rlf\r\n",
    ),
    *("🚴 é", "#note", "x" * 30_000),
]
DAYS = [
    *(None, date(1970, 1, 1), date(1969, 12, 31), date(2023, 1, 1), date(2023, 2, 28)),
    *(date(2024, 1, 15), date(2024, 1, 30), date(2024, 1, 31), date(2024, 2, 29)),
    *(date(2024, 12, 31), date(2025, 1, 15), date(2025, 1, 31), date(2025, 2, 1)),
]
INSTANTS = [
    *(
        utc(2024, 1, 20),
        utc(2024, 2, 1),
        utc(2024, 2, 15, 9),
        utc(2024, 3, 2),
        utc(2024, 7, 1),
    ),
    *(utc(2024, 12, 15, 9), utc(2025, 1, 1), utc(2025, 1, 15, 9), utc(2025, 2, 1)),
]
BAD_PAYLOADS = [
    None,
    "",
    "timeout",
    "null",
    "7",
    "[]",
    '[{"duration_min":1}]',
    '{"a":1',
    "{} x",
]
BAD_PAYLOADS += [
    '{"duration_min":5},{}] junk }',
    '{"duration_min":5},{"activity_date":""}',
]
FILE_NAMES = [
    "я" * 200,
    "été 100%+.csv",
    "_hidden",
    "sub/dir=1:x",
    "007",
    "",
    "g.csv",
    "h.csv",
]


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write every table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLES.items():
        table = arrow_table(schema, tables.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Return shuffled edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "employees": _employees(rng),
        "activities": _activities(rng),
        "declared_sports": [
            (rng.choice([*IDS, 77, None]), rng.choice(SPORTS)) for _ in range(90)
        ],
        "hr_csv_records": _hr_files(rng),
        "activity_csv_records": _activity_files(rng),
        "sport_csv_records": _sport_files(rng),
        "hr_changes": _hr_changes(rng),
        "activity_changes": _activity_changes(rng),
        "benefit_policies": [
            (
                policy_id,
                "made up",
                day,
                Decimal(rate),
                threshold,
                Decimal(cost),
                Decimal(budget),
            )
            for policy_id, day, rate, threshold, cost, budget in (
                (1, date(2025, 1, 31), "0.05", 15, "250", "5000.01"),
                (2, date(2024, 2, 29), "0.041667", 0, "95.55", "1e15"),
                (3, date(2024, 7, 15), "0", 30, "0", "-1"),
                (4, date(2025, 1, 31), "0.075", 1, "1", "0"),
                (5, date(2025, 1, 31), "0.03", 1, "1", "-20"),
            )
        ],
        "sites": [
            (1, "Site", "Nord", 48.0, 2.0),
            (2, "Site", None, 48.1, 2.1),
            (3, "Site", "Nord", NAN, 2.0),
            (4, "Site", "Sud", 44.0, None),
        ],
        "postcodes": [
            ("01000", "Ici", 48.0, 2.0),
            ("02000", "Là", 48.1, 2.05),
            ("03000", "Loin", -48.0, -170.0),
            ("04000", "Nulle part", INF, 2.0),
        ],
        "paths": _paths(random.Random(seed)),
        "postcode_junctions": [
            ("01000", 1),
            ("02000", 7),
            ("03000", 12),
            ("04000", 99),
        ],
        "site_junctions": [(1, 1), (2, 5), (3, 99)],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _paths(rng):
    lengths = [None, -1, 0, 5_000, 10_000, 15_000, 15_001, 2**31 - 1]
    flags = [True, True, False, None]
    return [
        (
            path_id,
            *rng.choices(range(14), k=2),
            rng.choice(lengths),
            *rng.choices(flags, k=3),
        )
        for path_id in range(60)
    ]


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 8)


def _random_owner_id(rng):
    return HOT_ID if rng.random() < 1 / 3 else rng.choice([*IDS, 41, 42])


def _random_timestamp(rng):
    if rng.random() < 0.4:
        return rng.choice(INSTANTS) + timedelta(microseconds=rng.choice([-1, 0, 0, 1]))
    return utc(2024, 1, 1) + timedelta(hours=rng.randrange(400 * 24))


def _hr_values(rng):
    return tuple(map(rng.choice, (SALARIES, ADDRESSES, MODES, DISTANCES)))


def _employees(rng):
    ids = [
        *IDS[:-3],
        IDS[-1],
        *rng.choices(IDS[:-3], k=12),
        *[None] * 4,
        *[HOT_ID] * 20,
    ]
    rows = [
        (
            employee_id,
            *_hr_values(rng),
            rng.choice([1, 1, 1, 2, 3, 4, 99, None]),
            rng.choice(["Achats", "achats", "Études", "", None]),
            rng.choice([*IDS, 90, None, employee_id]),
            rng.choice([*IDS, 41, employee_id]) if rng.random() < 0.3 else None,
        )
        for employee_id in ids
    ]
    return _with_duplicates(rng, rows)


def _activities(rng):
    def make_activity(activity_id, owner_id, timestamp):
        activity_date = timestamp.date() - timedelta(
            days=rng.choice([0, 0, 1, -1, 14, 20, 21, 30, 31, 300])
        )
        return (
            activity_id,
            owner_id,
            rng.choice(DAYS) if rng.random() < 0.25 else activity_date,
            rng.choice(SPORTS),
            rng.choice(
                [
                    None,
                    0,
                    -5,
                    1,
                    360,
                    600,
                    1440,
                    1441,
                    2**31 - 1,
                    -(2**31),
                    *range(30, 60),
                ]
            ),
            rng.choice([*DISTANCES, 1e-5, 1.2345678912e10]),
            rng.choice([None, 0, *range(100, 900, 50)]),
            rng.choice(TEXTS[:-1] if rng.random() < 0.95 else TEXTS),
            timestamp,
        )

    rows = [
        make_activity(
            f"a{rng.randrange(1500)}",
            _random_owner_id(rng) if i % 30 else None,
            _random_timestamp(rng),
        )
        for i in range(1200)
    ]
    rows += [make_activity("resent", HOT_ID, _random_timestamp(rng)) for _ in range(60)]
    gaps = [timedelta(0), timedelta(minutes=1), timedelta(minutes=10, microseconds=-1)]
    for owner_id, timestamp in ((1, utc(2024, 6, 30, 23)), (2, utc(2025, 3, 1))):
        for i in range(45):
            timestamp += timedelta(minutes=10) if i in (14, 29) else rng.choice(gaps)
            rows.append(make_activity(f"é{owner_id}-{i}", owner_id, timestamp))
    unique_rows = list({(row[0], row[-1]): row for row in rows}.values())
    return _with_duplicates(rng, unique_rows) + [unique_rows[1]] * 400


def _hr_changes(rng):
    repeated_values = [_hr_values(rng) for _ in range(2)]
    rows = []
    for change_id in rng.sample(range(-50, 10**6), 150):
        op = rng.choice("cuuud")
        values = rng.choice([*repeated_values, _hr_values(rng), _hr_values(rng)])
        values = (None,) * 4 if op == "d" and rng.random() < 0.8 else values
        rows.append(
            (change_id, _random_owner_id(rng), op, _random_timestamp(rng), *values)
        )
    return _with_duplicates(rng, rows)


def _activity_changes(rng):
    field_values = {
        "activity_date": [
            "2024-02-29",
            "2025-02-30",
            "2025-2-1",
            "01/02/2025",
            "2025-01-01 ",
            5,
        ],
        "activity_type": ["Vélo", "", 5, True, {"a": "b"}, None],
        "duration_min": [45, -3, "45", 45.5, 2**31, [1], None],
        "distance_km": [8.25, 7, 1e-7, "8.25", False, None],
        "calories_kcal": [300, 0, "many", None],
        "description": [*TEXTS[:-1], 1.5],
        "device": [{"gps": True}],
    }
    rows = []
    for change_id in rng.sample(range(-50, 10**6), 300):
        body = {
            name: rng.choice(values)
            for name, values in field_values.items()
            if rng.random() < 0.8
        }
        payload = json.dumps(
            body, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        rows.append(
            (
                change_id,
                "resent" if rng.random() < 1 / 3 else f"a{rng.randrange(300)}",
                _random_owner_id(rng) if rng.random() < 0.9 else None,
                rng.choice("cuud"),
                _random_timestamp(rng),
                rng.choice(BAD_PAYLOADS) if rng.random() < 0.2 else payload,
            )
        )
    return _with_duplicates(rng, rows)


def _files(rng, separator, encode, layouts):
    """Build CSV archive rows from (header, values per column, has a row with extra fields) layouts."""

    def quote_field(text):
        needs_quotes = any(character in text for character in f'{separator}"\r\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.1
            else text
        )

    rows = []
    for file_name, (header, columns, has_extra_fields) in zip(
        FILE_NAMES, layouts, strict=False
    ):
        null_markers = ["", "NA", "N/A", "NULL", "NaN"]
        records = []
        for _ in range(70):
            fields = [
                rng.choice(null_markers if rng.random() < 0.1 else values)
                for values in columns
            ]
            n_fields = len(fields) if rng.random() < 0.9 else rng.randrange(len(fields))
            records.append(
                separator.join(quote_field(field or "") for field in fields[:n_fields])
            )
        records += ["1" + separator * len(columns)] * has_extra_fields
        rng.shuffle(records)
        rows += [
            (file_name, record_no, encode(record))
            for record_no, record in enumerate([header, *records], 1)
        ]
    return rows


_FILE_IDS = ["1", "1", "01", " 1", "Ext2", "EXT2", "É3", "na"]


def _encode_latin1(text):
    return text.encode("latin-1", "replace")


def _hr_files(rng):
    salaries = [
        "30002.50",
        "-5",
        "0.005",
        "0.015",
        "0.0050001",
        "007",
        "999999999999999.999",
    ]
    distances = ["15", "15.01", "25", "-1", "0.5"]
    standard_header = "ID salarié;Salaire brut;Adresse du domicile;Moyen de déplacement"
    columns = [_FILE_IDS, salaries, ADDRESSES, MODES]
    reordered_header = (
        '"Moyen de\ndéplacement";\xa0ID SALARIÉ ;Salaire-brut;"a;""b""";a___b;'
    )
    layouts = [
        (
            f"{standard_header};distance_domicile_travail_km",
            [*columns, distances],
            False,
        ),
        (
            reordered_header,
            [MODES, _FILE_IDS, salaries, TEXTS[:-1], distances, distances],
            False,
        ),
        (
            f"{standard_header};Distance domicile-travail (km)",
            [*columns, ["far"]],
            False,
        ),
        (f"{standard_header};ID salarie", [*columns, ["other"]], False),
        (standard_header, columns, True),
        (f"{standard_header};SALAIRE BRUT", [*columns, salaries], False),
        (standard_header, [_FILE_IDS, ["1", "12,5", "5\n"], ADDRESSES, MODES], False),
        ("", [_FILE_IDS], False),
    ]
    return _files(rng, ";", _encode_latin1, layouts)


def _activity_files(rng):
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-1-1",
        "01/02/2024",
        "2024-01-01\n",
        "1500-03-01",
    ]
    numbers = [
        "45",
        "-0",
        "4.5",
        "4,5",
        " 45",
        "1e3",
        "1234567890",
        "45\n",
        "dix",
        "5.",
    ]
    standard_header = "ID activité,ID salarié,Date,Type d'activité,Durée (min),Distance (km),Calories (kcal)"
    columns = [["u1", "U2"], _FILE_IDS, dates, SPORTS, numbers, numbers, numbers]
    reordered_header = 'Description, Type d’activité,"Appareil, modèle",ID SALARIÉ'
    layouts = [
        (f"{standard_header},Description", [*columns, TEXTS], False),
        (reordered_header, [TEXTS, SPORTS, dates, _FILE_IDS], False),
        (standard_header, columns, True),
        (f"{standard_header},DATE", [*columns, dates], False),
        ("ID salarié,Date", [_FILE_IDS, dates], False),
        (standard_header, columns, False),
    ]
    return _files(rng, ",", str, layouts)


def _sport_files(rng):
    layouts = [
        ("ID salarié;Pratique d'un sport", [_FILE_IDS, SPORTS], True),
        (" PRATIQUE D'UN SPORT? ;Pratique d'un sport", [SPORTS, ["second"]], True),
        ("ID salarié;Colonne 2", [_FILE_IDS, SPORTS], False),
    ]
    return _files(rng, ";", _encode_latin1, layouts)
