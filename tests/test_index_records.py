"""Records of the earlier search service against a plain reading of each with Python's JSON parser."""

from __future__ import annotations

import json

from tasktrail.operators.index_records import decode_index_records

FIELDS = ["url", "file", "title", "content", "user"]


class Number(str):
    """A number as it was written."""


def _unescape(text):
    try:
        return json.loads(f'"{text}"') if text is not None else None
    except ValueError:
        return text


def _read(record):
    def no_constant(name):
        raise ValueError(name)
    try:
        value = json.loads(record, parse_float=Number, parse_int=Number, parse_constant=no_constant)
    except (TypeError, ValueError):
        return None
    if not isinstance(value, dict) or any(type(value.get(k)) is not str for k in ("_type", "_id")):
        return None
    source = value.get("_source")
    if not isinstance(source, dict) or not {"url", "file"} & set(source):
        return None
    row = {"task": value["_type"], "id": value["_id"]} | {
        f: str(source[f]) if isinstance(source.get(f), str) else None for f in FIELDS}
    page = "url" in source
    row = {k: _unescape(v) if page or k == "content" else v for k, v in row.items()}
    return row | {"kind": "page" if page else "file"}


def test_records_made_up_for_this_test(spark):
    file = '{"_type":"t","_id":"a\\\\/b","_source":{"file":"a\\\\/b","content":%s}}'
    contents = ['1.50', '-0.0', 'true', 'null', '[1, "s"]', '{"content": "inner"}', '""', '"s"', '"null"', '"a\\\\nb"',
                '"50\\\\% done"', r'"say \"hi\""', r'"say \\\"hi\\\""', r'"\\u0041\\\\"', '"x\\\\"', '12' * 250, '01', '"a\\nb \\\\n"',
                json.dumps("\\n" * 200_000)]
    records = [file % c for c in contents] + [
        '{"_type":"t\\\\/u","_id":"h\\\\/","_source":{"url":null,"title":"\\\\u00e9","user":7.10,"file":"f"}}',
        '{"_type":"t","_id":"x","_source":{"title":"no key"}}', '{"_type":1,"_id":"x","_source":{"url":"u"}}',
        '{"_type":"t","_id":"x","_source":"url"}', '{"_type":"t","_id":"x"}', '[]', '', None, ' {"_type":"t"} ', 'null',
        '{"_type":"t","_id":"x","_source":{"url":"u"}} more', ' {"_type":"t","_id":"x","_source":{"url":"u"}}\n']
    raw = spark.createDataFrame(list(enumerate(records)), "record_id bigint, record string")
    for row in decode_index_records(raw).collect():
        want = _read(records[row.record_id])
        assert (row.reason is None) == (want is not None), row.record_id
        if want:
            assert {k: row[k] for k in want} == want, row.record_id
