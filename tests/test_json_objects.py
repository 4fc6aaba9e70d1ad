"""Compare JSON parsing with the standard library. Payloads are synthetic, many deliberately malformed."""

import json

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from rowferry.audits.messages import profile_schema_drift
from rowferry.operators.json_objects import (
    extract_object_members,
    parse_objects,
    extract_scalar_field,
)
from rowferry.operators.records import (
    decode_messages,
    repair_whole_numbers,
    validate_messages,
)
from tests.support import (
    START,
    STOCK,
    assert_rows,
    make_df,
    stock_message,
    collect_tuples,
)

FIELDS = STOCK.columns
FAST_PATH_PAYLOAD = stock_message(7, "bolt", 3, "2024-04-01 00:00:00")
PAYLOAD_SUFFIXES = [
    b" \n",
    b"x",
    b"]",
    b"}",
    b",",
    b",{}",
    b',{"id":"1"}]}',
    FAST_PATH_PAYLOAD,
    b"\x00",
    b"//",
]
LITERALS = b"""7 -0 1e5 1E+5 30.00 -1.50 1e999 123456789012345678901234567890 true null "null" "[1]"
007 +7 1. .5 0x1 NaN Infinity 'a' "a\\'" "\\u0037" "\\u12" "a\\"b" "\\\\" ":1.5," "\xe9" [1,]"""
EDGE_CASE_PAYLOADS = [
    None,
    *b'|{}| |null|7|""|[]|{id:"1"}|{1:2}|{"id":"1",}|{"id":"a\tb"}|{"ID":"1"}|{"":"1"}'.split(
        b"|"
    ),
    b'{"id":"1","id":2.0}',
    b'{"id":"1","id":null}',
    b'{"\\u0069d" : 1e5 }',
    b'{"x":{"id":"1"},"amount":"2"}',
    b"\xef\xbb\xbf" + FAST_PATH_PAYLOAD,
    b"[" + FAST_PATH_PAYLOAD + b"]",
    *(FAST_PATH_PAYLOAD + suffix for suffix in PAYLOAD_SUFFIXES),
    *(FAST_PATH_PAYLOAD[:length] for length in range(0, len(FAST_PATH_PAYLOAD) + 1, 3)),
    *(FAST_PATH_PAYLOAD.replace(b'"7"', literal) for literal in LITERALS.split()),
    *(FAST_PATH_PAYLOAD.replace(b'"bolt"', literal) for literal in LITERALS.split()),
    *(FAST_PATH_PAYLOAD.replace(b"bolt", bytes([byte])) for byte in range(256)),
    *(
        FAST_PATH_PAYLOAD.replace(b"bolt", text)
        for text in (b"\xef\xbf\xbd", b"\xed\xa0\x80", b"\xc0\xa2")
    ),
    FAST_PATH_PAYLOAD.replace(b"bolt", "é😀".encode() * 20_000),
    stock_message(7, 'é\\\n"' * 20_000),
]


class JsonNumber(str):
    """The original text of a JSON number."""


class JsonMembers(list):
    """The key-value pairs of a JSON object."""


JSON_TYPE_NAMES = {
    str: "string",
    JsonNumber: "number",
    bool: "boolean",
    list: "array",
    JsonMembers: "object",
}


def parse_members(payload):
    try:
        parsed = json.loads(
            (payload or b"").decode(),
            object_pairs_hook=JsonMembers,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=int,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, JsonMembers) else None


def value_to_text(value):
    return json.dumps(value) if isinstance(value, bool) else value


@st.composite
def payloads(draw):
    values = st.text('07a é😀"\\\n:,}', max_size=4)
    if draw(st.booleans()):
        values |= st.none() | st.booleans() | st.integers() | st.floats()
    text = json.dumps({name: draw(values) for name in FIELDS}, ensure_ascii=False)
    position = draw(st.integers(0, len(text)))
    noise = draw(st.sampled_from(["", "", *'"\\,:} 0.']))
    return (text[:position] + noise + text[position:]).encode()


def on_payloads(test):
    batches = st.lists(payloads(), min_size=100, max_size=100)
    return example(values=EDGE_CASE_PAYLOADS)(given(values=batches)(test))


def make_numbered_messages(spark, values):
    return make_df(spark, enumerate(values), "number int, value binary")


@pytest.mark.parametrize("fields", [FIELDS, ["id"], ["changed", "label"]], ids="+".join)
@on_payloads
def test_fields_match_strict_parser(spark, fields, values):
    records = dict(
        collect_tuples(
            parse_objects(make_numbered_messages(spark, values), fields, FIELDS).drop(
                "value"
            )
        )
    )
    for number, value in enumerate(values):
        expected = members = parse_members(value)
        if members is not None:
            expected = {name: value_to_text(dict(members).get(name)) for name in fields}
        assert records[number] == expected, value


@on_payloads
def test_keys_and_types_match_strict_parser(spark, values):
    for _, value, names, types in collect_tuples(
        extract_object_members(make_numbered_messages(spark, values), FIELDS)
    ):
        members = parse_members(value)
        actual = None if names is None else list(zip(names, types, strict=True))
        assert actual == (
            members and [(k, JSON_TYPE_NAMES.get(type(v), "null")) for k, v in members]
        ), value


@pytest.mark.parametrize("wanted", [(str,), (str, JsonNumber)], ids=len)
@on_payloads
def test_extract_scalar_field_accepts_only_requested_types(spark, wanted, values):
    result_df = extract_scalar_field(
        make_numbered_messages(spark, values),
        "id",
        FIELDS,
        "text",
        numbers=JsonNumber in wanted,
    )
    for _, value, text in collect_tuples(result_df):
        expected = dict(parse_members(value) or []).get("id")
        assert text == (expected if type(expected) in wanted else None), value


@on_payloads
def test_validation_and_decoding_report_same_rejection_reasons(spark, values):
    boundary_payloads = [
        stock_message(key) for key in (10**18 - 1, 2**63 - 1, 2**63, "")
    ]
    messages_df = make_numbered_messages(spark, [*values, *boundary_payloads])
    decoded_df = decode_messages(messages_df, STOCK).select("number", "reason")
    assert_rows(
        validate_messages(messages_df, STOCK).select("number", "reason"),
        collect_tuples(decoded_df),
    )


def test_nested_numbers_remain_unquoted(spark):
    messages_df = make_numbered_messages(
        spark, [b'{"id": 1e5, "label": {"id": 1.5, "amount": [2.5, "x"]}}']
    )
    records_df = parse_objects(messages_df, ["id", "label"]).select("record.*")
    assert_rows(records_df, [("1e5", '{"id":1.5,"amount":[2.5,"x"]}')])


def test_nested_values_preserve_precision_and_escapes(spark):
    compact_json = (
        r'[1e5,1.10,0.12345678901234567890123,1e999,-0,{"a ]":"\u00e9 \" \\"},[]]'
    )
    spaced_json = compact_json.replace(",", " ,\n ")
    messages_df = make_numbered_messages(
        spark, [f'{{"id": {spaced_json}, "label": 2.50}}'.encode()]
    )
    assert_rows(
        parse_objects(messages_df, ["id", "label"]).select("record.*"),
        [(compact_json, "2.50")],
    )


def test_nesting_depth_and_key_length_do_not_affect_validity(spark):
    deep_array = "[" * 20_000 + "]" * 20_000
    long_key = "k\\n😀" * 30_000
    valid = [
        f'"x":{deep_array}',
        f'"label":{deep_array}',
        f'"{long_key}":1',
        f'"x":{{"{long_key}" :"{long_key}"}}',
    ]
    malformed = [
        f'"x":{deep_array[:-1]}',
        f'"{long_key}\\q":1',
        '"x":[1 2]',
        '"x":[1,]',
        '"x":[]],"y":[[]',
    ]
    values = [
        FAST_PATH_PAYLOAD[:-1] + f",{member}}}".encode() for member in valid + malformed
    ]
    messages_df = make_numbered_messages(spark, values)
    reasons = list(
        enumerate([None] * len(valid) + ["not_json_object"] * len(malformed))
    )
    assert_rows(
        validate_messages(messages_df, STOCK).select("number", "reason"), reasons
    )
    decoded_df = decode_messages(messages_df, STOCK)
    assert_rows(decoded_df.select("number", "reason"), reasons)
    assert_rows(decoded_df.filter("number = 1").select("item.label"), [(deep_array,)])
    types_df = (
        extract_object_members(messages_df, FIELDS).dropna().selectExpr("kinds[4]")
    )
    assert_rows(types_df, [("array",), ("array",), ("number",), ("object",)])


def test_long_keys_are_not_truncated(spark):
    long_text = 'k"\n😀' * 20_000
    objects = [
        {long_text + "a": 1, long_text + "b": {"inner": [long_text]}, "last": '": x'},
        {"id": long_text, "": None},
    ]
    values = [
        json.dumps(members, separators=(" , ", " : ")).encode() for members in objects
    ]
    values += [b"{" + b" " * 20_000 + b"}", values[0][:-1]]
    result_df = extract_object_members(
        make_numbered_messages(spark, values), FIELDS
    ).select("number", "names")
    assert [names for _, names in sorted(collect_tuples(result_df))] == [
        *map(list, objects),
        [],
        None,
    ]


def test_repair_accepts_only_unambiguous_whole_numbers(spark):
    amounts = [b"30.0", b'"30.00"', b"1e5", b"3.5", b'"30."', b"30"]
    messages_df = make_numbered_messages(
        spark, [FAST_PATH_PAYLOAD.replace(b'"3"', amount) for amount in amounts]
    )
    repaired_df = repair_whole_numbers(messages_df, STOCK)
    assert_rows(repaired_df.select("number", "item.amount"), [(0, 30), (1, 30)])


def test_schema_drift_counts_last_occurrence_of_duplicate_key(spark):
    value = b'{"id": "1", "id ": [], "id": 2}'
    messages_df = make_df(
        spark, [(START, value)] * 2, "appended_at timestamp_ntz, value binary"
    )
    expected = [
        ("id", "number", 2, START, START, True),
        ("id ", "array", 2, START, START, False),
    ]
    assert_rows(profile_schema_drift(messages_df, STOCK), expected)
