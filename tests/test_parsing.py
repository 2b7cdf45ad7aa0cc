"""Directory and edge-list line parsing."""

from __future__ import annotations

from tallygraph.sources.text_files import parse_directory_lines, parse_edge_lines


def test_directory_lines(spark):
    # made-up directory lines for the test, including deliberately unusable ones
    lines = [
        (1, "US,ALPHA,http://a.example/"),
        (2, "IT,Beta,"),
        (3, "FR,Alpha, East,http://u.example/"),
        (4, 'FR,"Alpha, East",http://q.example/'),
        (5, "DE,A,B,C,http://m.example/"),
        (6, ""),
        (7, "single"),
        (8, ",,,"),
        (9, " US , Spaced ,w "),
    ]
    entries, invalid = parse_directory_lines(spark.createDataFrame(lines, "entry_id bigint, line string"))
    got = {r.entry_id: (r.country, r.name, r.website) for r in entries.collect()}
    assert got == {
        1: ("US", "ALPHA", "http://a.example/"),
        2: ("IT", "Beta", "Beta"),
        3: ("FR", "Alpha,  East", "http://u.example/"),
        4: ("FR", '"Alpha,  East"', "http://q.example/"),
        5: ("DE", "A, B", "http://m.example/"),
        9: (" US ", " Spaced ", "w "),
    }
    assert sorted(r.entry_id for r in invalid.collect()) == [6, 7, 8]


def test_edge_lines(spark):
    # made-up edge lines for the test, including deliberately unreadable ones
    lines = [
        (1, "1\t2"), (2, "# comment"), (3, ""), (4, "3 4"), (5, "5\t6\t7"), (6, "8\t9\r"),
        (7, " 1\t2"), (8, "x\t2"), (9, "12"), (10, "   "), (11, "+1\t-2"), (12, "1.5\t2"),
        (13, "99999999999999999999\t1"), (14, "-9223372036854775808\t9223372036854775807"),
    ]
    valid, invalid = parse_edge_lines(spark.createDataFrame(lines, "line_no bigint, line string"))
    got = {r.line_no: (r.src, r.dst) for r in valid.collect()}
    assert got == {1: (1, 2), 4: (3, 4), 5: (5, 6), 6: (8, 9), 11: (1, -2),
                   14: (-9223372036854775808, 9223372036854775807)}
    assert sorted(r.line_no for r in invalid.collect()) == [7, 8, 9, 10, 12, 13]
