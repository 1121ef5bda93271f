"""Landed-line parsing against a plain-Python statement of the same rules, on random dirty lines.

The lines are made up for the test: short strings over digits, signs,
separators, blanks, carriage returns and a letter.
"""

import re

from hypothesis import HealthCheck, given, settings, strategies as st

from amity.sources.landing import parse_adjacency_lines, parse_profile_lines

INTEGER = re.compile(r"[+-]?[0-9]+")
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _long(text):
    t = text.strip(" ")
    if INTEGER.fullmatch(t) and LONG_MIN <= int(t) <= LONG_MAX:
        return int(t)
    return None


def _fields(line, sep):
    if line.endswith("\r"):
        line = line[:-1]
    fields = line.split(sep)
    while len(fields) > 1 and fields[-1] == "":
        fields.pop()
    return fields


def expected_adjacency(line):
    fields = _fields(line, "\t")
    user = _long(fields[0])
    if len(fields) > 2 or user is None:
        return None
    friends = []
    if len(fields) == 2:
        friends = [v for v in (_long(t) for t in fields[1].split(",")) if v is not None]
    return user, friends


def expected_profile(line):
    fields = _fields(line, ",")
    user = _long(fields[0])
    if len(fields) != 10 or user is None:
        return None
    return user, fields[1], fields[6], fields[9]


adjacency_lines = st.lists(st.text(alphabet="0129 ,\t\r+-a", max_size=14), min_size=1, max_size=40)
profile_lines = st.lists(st.text(alphabet="07 ,\r/a", max_size=30), min_size=1, max_size=40)


def _frame(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id bigint, line string")


@SETTINGS
@given(lines=adjacency_lines)
def test_adjacency_parsing_follows_the_rules(spark, lines):
    got = {r.line_id: (r.user_id, list(r.friends)) for r in parse_adjacency_lines(_frame(spark, lines)).collect()
           if r.reject_reason is None}
    want = {i: expected_adjacency(line) for i, line in enumerate(lines) if expected_adjacency(line) is not None}
    assert got == want


@SETTINGS
@given(lines=profile_lines)
def test_profile_parsing_follows_the_rules(spark, lines):
    got = {r.line_id: (r.user_id, r.first_name, r.zip, r.birth_text)
           for r in parse_profile_lines(_frame(spark, lines)).collect() if r.reject_reason is None}
    want = {i: expected_profile(line) for i, line in enumerate(lines) if expected_profile(line) is not None}
    assert got == want


def test_profile_lines_with_ten_fields_are_recognised(spark):
    # Made-up profile rows: a valid one, one with trailing separators and a carriage return, one too short.
    lines = ["7,Ann,x,1 Oak,Alton,TX,01001,x,x,3/1/1990", "8,Bo,x,2 Oak,Alton,TX,02002,x,x,1/1/1980,,\r", "9,too,short"]
    got = {r.line_id: r.user_id for r in parse_profile_lines(_frame(spark, lines)).collect() if r.reject_reason is None}
    assert got == {0: 7, 1: 8}
