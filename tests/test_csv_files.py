"""Test CSV I/O on real files with synthetic content, using single and multiple input splits."""

import csv
import gzip
import io
import logging
import random

import pytest

from perkmill.functions.csv_syntax import COMMA_UTF8, SEMICOLON_LATIN1
from perkmill.functions.headers import ascii_name
from perkmill.plans.ingest import export, loads, queries
from perkmill.policy import YEAR_END_POLICY
from perkmill.session import settings
from perkmill.sources.csv_archive import restore_files
from perkmill.sources.csv_feeds import MISSING_VALUES, Feed, Field, read_delivery
from perkmill.sources.csv_files import read_files
from perkmill.sources.dataset import read_table
from tests.odd_tables import write_tables
from tests.support import metered, collect_sorted, table, write_file

HR_HEADER = "ID salarié;Salaire brut;Moyen de déplacement"
WHOLE_OR_SPLIT = pytest.mark.parametrize(
    "limit", [2**20, 9_973], ids=["whole", "split"]
)


def feed(dialect=COMMA_UTF8, **options):
    fields = (
        Field("a", ("a_1",), required=True),
        Field("b", ("b",)),
        Field("c", ("c",)),
    )
    return Feed(dialect, ascii_name, fields, **options)


def read_feed_folder(spark, folder, feed, max_split_bytes=2**20):
    """Read a folder in splits of at most `max_split_bytes` bytes."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(max_split_bytes)}):
        return read_delivery(read_files(spark, [str(folder)], feed.dialect), feed)


@WHOLE_OR_SPLIT
@pytest.mark.parametrize(
    ("dialect", "line_end"), [(COMMA_UTF8, "\n"), (SEMICOLON_LATIN1, "\r\n")]
)
def test_csv_module_output_round_trips(spark, tmp_path, limit, dialect, line_end):
    rng = random.Random(1)
    tokens = ['"', '""', ",", ";", "\n", "\n\n", "\r\n", "\\", " ", "é", "x", "NA"]
    records = [
        [
            "".join(rng.choices(tokens, k=rng.randrange(4)))
            for _ in range(rng.randint(2, 3))
        ]
        for _ in range(4000)
    ]
    records.insert(2000, ["longer than a split", "a,b\n" * 8000, '"' * 20_000])
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=dialect.separator, lineterminator=line_end)
    writer.writerows([["A\n1", "b", "c"], *records])
    (tmp_path / "all.csv").write_bytes(buffer.getvalue().encode(dialect.encoding))
    delivery = read_feed_folder(spark, tmp_path, feed(dialect), limit)
    padded = [(*record, "")[:3] for record in records]
    expected = [
        tuple("" if field in MISSING_VALUES else field for field in row)
        for row in padded
    ]
    assert collect_sorted(delivery.rows.fillna(""), "a", "b", "c") == sorted(expected)


@WHOLE_OR_SPLIT
def test_each_file_is_validated_and_parsed_with_its_own_header(spark, tmp_path, limit):
    write_file(tmp_path, "plain.csv", "a 1,b,c", "1,2,3", "", "4")
    write_file(
        tmp_path / "deeper",
        "été 100%+[1].csv",
        "\N{BYTE ORDER MARK}C,extra,A-1",
        "5,x,6",
    )
    write_file(tmp_path, "only header.csv", "a 1")
    write_file(tmp_path, "unnamed.csv", "b,c", "1,2")
    write_file(tmp_path, "doubled.csv", "a 1,b,B", "1,2,3")
    write_file(tmp_path, "long.csv", "a 1,b", "1,2", "1,2,")
    write_file(tmp_path, "cut off.csv", "a 1,b", '1,"2', "3,4")
    write_file(tmp_path, "inches.csv", "a 1", '5" disk', '8" disk')
    write_file(tmp_path, "latin.csv", "a 1", "é", encoding="latin-1")
    write_file(tmp_path, "nothing.csv")
    write_file(tmp_path / "deeper", "_hidden é.csv", "a 1", "9")
    write_file(tmp_path, "_SUCCESS")
    write_file(
        tmp_path, "marks.csv", '\N{BYTE ORDER MARK}"a\n1"', "\N{BYTE ORDER MARK}2"
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b'a 1,b\n7,"x\ny"\n8,"Le" "Clos" 2')
    )
    delivery = read_feed_folder(spark, tmp_path, feed(), limit)
    assert dict(collect_sorted(delivery.refused(), "file_name", "verdict")) == {
        "unnamed.csv": "missing_column",
        "doubled.csv": "header_clash",
        "long.csv": "long_record",
        "cut off.csv": "stray_quote",
        "nothing.csv": "empty",
        "_hidden é.csv": "hidden_name",
        "latin.csv": "bad_encoding",
    }
    assert delivery.files.count() == 13
    assert collect_sorted(delivery.rows, "a", "b", "c", "file_name") == [
        ("1", "2", "3", "plain.csv"),
        ("4", None, None, "plain.csv"),
        ('5" disk', None, None, "inches.csv"),
        ("6", None, "5", "été 100%+[1].csv"),
        ("7", "x\ny", None, "packed.csv.gz"),
        ("8", '"Le" "Clos" 2', None, "packed.csv.gz"),
        ('8" disk', None, None, "inches.csv"),
        ("\N{BYTE ORDER MARK}2", None, None, "marks.csv"),
    ]


@WHOLE_OR_SPLIT
def test_distant_literal_quotes_do_not_drop_records(spark, tmp_path, limit):
    sports = ['VTT 26"', *["Yoga"] * 5_000, 'VTT 29"']
    write_file(
        tmp_path, "x.csv", "a 1,b", *(f"{n},{sport}" for n, sport in enumerate(sports))
    )
    rows = collect_sorted(
        read_feed_folder(spark, tmp_path, feed(), limit).rows, "a", "b"
    )
    assert rows == sorted((str(number), sport) for number, sport in enumerate(sports))


def test_detects_bad_encoding_in_headers_and_multiline_records(spark, tmp_path):
    write_file(tmp_path, "header.csv", "a 1,durée", "1,2", encoding="latin-1")
    write_file(
        tmp_path,
        "broken.csv",
        "a 1,b",
        '1,"une',
        "journée",
        'à vélo"',
        encoding="latin-1",
    )
    write_file(tmp_path, "sound.csv", "a 1,durée", '1,"\N{REPLACEMENT CHARACTER}', 'é"')
    assert dict(
        collect_sorted(
            read_feed_folder(spark, tmp_path, feed()).files, "file_name", "verdict"
        )
    ) == {
        "header.csv": "bad_encoding",
        "broken.csv": "bad_encoding",
        "sound.csv": "accepted",
    }


def test_unclosed_quote_does_not_consume_following_records(spark, tmp_path):
    write_file(
        tmp_path, "x.csv", "a 1,b", '1,"Le Clos', "2,plain", '3,"x', 'y"', "4,end"
    )
    delivery = read_feed_folder(spark, tmp_path, feed(tolerant=True))
    assert collect_sorted(delivery.rows, "a", "b") == [
        ("2", "plain"),
        ("3", "x\ny"),
        ("4", "end"),
    ]
    assert collect_sorted(delivery.files, "data_records", "malformed_records") == [
        (4, 1)
    ]


def test_fuzzed_input_parses_identically_across_split_sizes(spark, tmp_path):
    rng = random.Random(1)
    for name in "abc":
        tokens = ['"', ",", "\n", "\r\n", "x", "\N{BYTE ORDER MARK}"]
        random_text = "".join(rng.choices(tokens, [2, 3, 3, 1, 6, 1], k=500))
        write_file(tmp_path, name, "a 1,b,c,d,e,f", random_text)
    whole, split = (
        read_feed_folder(spark, tmp_path, feed(tolerant=True), limit)
        for limit in (2**20, 47)
    )
    assert collect_sorted(whole.verdicts()) == collect_sorted(split.verdicts())
    assert (
        collect_sorted(whole.rows, *"abc") == collect_sorted(split.rows, *"abc") != []
    )


def test_tolerant_feed_skips_malformed_records_and_warns(spark, tmp_path, caplog):
    write_file(tmp_path, "x.csv", "a 1,b,B", "1,first,second", "2,,,", "3", '4,"open')
    with caplog.at_level(logging.WARNING):
        delivery = read_feed_folder(spark, tmp_path, feed(tolerant=True))
    assert collect_sorted(delivery.rows, "a", "b") == [("1", "first"), ("3", None)]
    assert "x.csv has 2 malformed records" in caplog.text


def test_hr_load_logs_rejected_files_and_default_distance(spark, tmp_path, caplog):
    write_file(tmp_path, "near.csv", HR_HEADER, "Ext1;10.005;velo", encoding="latin-1")
    write_file(tmp_path, "comma.csv", HR_HEADER, "2;12,5;velo", encoding="latin-1")
    with caplog.at_level(logging.WARNING):
        df = loads.load_hr_files(spark, str(tmp_path), YEAR_END_POLICY).rows
    assert collect_sorted(df) == [("near.csv", "ext1", 10, None, "velo", 5.0, True)]
    assert "near.csv gets the default commute_km = 5.0" in caplog.text
    assert (
        "comma.csv refused (bad_number); columns found: id_salari_, salaire_brut"
        in caplog.text
    )


def test_missing_folder_raises_and_empty_folder_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        loads.load_activity_files(spark, str(tmp_path / "absent"))
    assert loads.load_activity_files(spark, str(tmp_path)).rows.isEmpty()


def test_single_line_records_in_split_file_are_scanned_once_without_shuffle(
    spark, tmp_path
):
    lines = [
        f'{n},"two\nlines"' if n % 500 == 0 else f'{n},"a, b"' for n in range(20_000)
    ]
    write_file(tmp_path, "x.csv", "a 1,b", *lines)
    with metered() as metrics:
        df = read_feed_folder(spark, tmp_path, feed(), 9_973).rows
        df.write.format("noop").mode("append").save()
    assert df.count() == 20_000
    assert metrics["Scan text"] == 20_041
    assert metrics["Exchange"] < 300


def test_only_multiline_records_are_shuffled_above_broadcast_threshold(spark, tmp_path):
    lines = [
        f'{n},"in\nthree\nlines"' if n % 25 == 0 else f"{n},plain"
        for n in range(100_000)
    ]
    write_file(tmp_path, "x.csv", "a 1,b", '-1,"like\na,record\n"', *lines)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}
    ), metered() as metrics:
        df = read_feed_folder(spark, tmp_path, feed()).rows
        df.write.format("noop").mode("append").save()
    assert collect_sorted(df.groupBy("b").count()) == [
        ("in\nthree\nlines", 4_000),
        ("like\na,record\n", 1),
        ("plain", 96_000),
    ]
    # Shuffled: the 12,000 lines of multiline records, their lookup entries, and the joined records.
    assert 24_000 < metrics["Exchange"] < 29_000


def test_file_restored_in_parts_is_validated_as_one_file(spark, tmp_path):
    valid_records = ["a 1,b", *(f'{number},"x\ny"' for number in range(25))]
    files = {
        "good.csv": valid_records,
        "bad.csv": [*valid_records, "1,2,3"],
        "small.csv": valid_records[:3],
    }
    rows = [
        (name, number, record)
        for name in files
        for number, record in enumerate(files[name], 3)
    ]
    archive = table(spark, "activity_csv_records", rows[::-1])
    folder = tmp_path / "restored"
    restore_files(archive, str(folder), records_per_part=10)
    parts = [path.read_text() for path in folder.glob("delivery=*/part=[0-9]*/part-*")]
    assert len(parts) == 7
    assert all(part.startswith("a 1,b\n") for part in parts)
    assert "\n".join(valid_records[:3]) + "\n" in parts
    validation_results = read_feed_folder(spark, folder, feed()).files
    assert collect_sorted(
        validation_results, "file_name", "data_records", "verdict"
    ) == [
        ("bad.csv", 26, "long_record"),
        ("good.csv", 25, "accepted"),
        ("small.csv", 2, "accepted"),
    ]


def test_acceptance_check_matches_load_for_unusual_file_names(spark, tmp_path):
    header = f"{HR_HEADER};distance_domicile_travail_km".encode("latin-1")
    records = {"é🚴" * 100: b"1;10;velo;3", "return.csv": b"2;10;velo;3\r"}
    rows = [
        (name, *entry)
        for name in records
        for entry in ((1, header), (10**15, records[name]))
    ]
    folder = write_tables(tmp_path, {"hr_csv_records": rows})
    results = collect_sorted(
        queries.hr_file_acceptance(spark, folder), "file_name", "verdict"
    )
    assert results == [("return.csv", "bad_number"), ("é🚴" * 100, "accepted")]
    assert collect_sorted(queries.hr_files_load(spark, folder), "file_name") == [
        ("é🚴" * 100,)
    ]


def test_export_overwrites_previous_output_and_can_be_loaded(
    spark, tmp_path, odd_folder
):
    activities = read_table(spark, odd_folder, "activities")
    export.export_activities(activities.union(activities), str(tmp_path))
    assert (
        export.export_activities(activities.repartition(3), str(tmp_path))
        == activities.count()
    )
    headers = {path.read_text().split("\n")[0] for path in tmp_path.glob("part-*")}
    assert headers == {
        "ID activité,ID salarié,Date,Type d'activité,Durée (min),Distance (km),Calories (kcal),"
        "Description"
    }
    loaded = loads.load_activity_files(spark, str(tmp_path)).rows
    columns = ("activity_id", "activity_date", "calories_kcal")
    assert collect_sorted(loaded, *columns) == collect_sorted(activities, *columns)


def test_export_round_trips_special_characters(spark, tmp_path):
    rng, characters = random.Random(1), "\"'\\,# \t\r\n\0\x1a\x85\N{BYTE ORDER MARK}a"
    columns = ("activity_id", "activity_type", "description")
    rows = [
        {
            name: "".join(rng.choices(characters, k=rng.randint(1, 4)))
            for name in columns
        }
        for _ in range(5000)
    ]
    activities = table(spark, "activities", rows)
    export.export_activities(activities, str(tmp_path))
    reloaded = export.read_export(spark, str(tmp_path))
    assert collect_sorted(reloaded, *columns) == collect_sorted(activities, *columns)
