"""Field values come back as they were sent."""

from __future__ import annotations

from tasktrail.operators.documents import decode_doc_events, decode_uploads


def test_numbers_keep_their_digits(spark):
    long = "9" * 500
    cases = [  # content and user as written in the body, and as text
        ('"1.5"', "1.5", '7.10', "7.10"), ("1.50", "1.50", '"u"', "u"), (long, long, "null", None),
        ("-1e3", "-1e3", "0", "0"), ('"a \\" 1.50 \\\\"', 'a " 1.50 \\', "1E400", "1E400"), ('"Infinity"', "Infinity", "-0.0", "-0.0")]
    bodies = [(n, None, '{"x": {"content": 2.50, "user": [1.0]}, "filename": "f 1.50", "content" : %s, "task":"t","user":%s,'
                        '"y":{"content":1.50}}' % (content, user)) for n, (content, _, user, _) in enumerate(cases)]
    bodies.append((99, None, '{"filename":"f","task":"t","content":"%s1"}' % ("line\\n" * 50_000)))
    found = {r.seq: r for r in decode_doc_events(spark.createDataFrame(bodies, "seq bigint, arrived_at timestamp, body string")).collect()}
    for n, (_, content, _, user) in enumerate(cases):
        assert (found[n].reason, found[n].content, found[n].user, found[n].filename) == (None, content, user, "f 1.50")
    assert found[99].content == "line\n" * 50_000 + "1"
    upload = spark.createDataFrame([(1, None, '{"userid":"u","filename":"f","payload":3.140}')], "upload_id bigint, received_at timestamp, body string")
    assert decode_uploads(upload).first().payload == "3.140"
