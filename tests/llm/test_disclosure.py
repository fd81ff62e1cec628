"""Personal data against plain regular expressions; all addresses, numbers and names are made up for the tests."""

import hashlib
import random
import re

import pytest

from crimescope.llm import disclosure

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, key int"
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def expected(text):
    """The number of matches of each kind, and all of them as text."""
    found = {kind: [] for kind in FORMS}
    for kind, pattern in FORMS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if valid[kind]:
                found[kind].append(f"{kind}:{m.start()}:{m.end()}")
    return *[len(f) for f in found.values()], ",".join(sum(found.values(), []))


def answers(spark, folder):
    return [(r.doc_id, (r.n_email, r.n_ip, r.n_card, r.n_phone), r.base_sha256, r.spans) for r in disclosure.find_in_documents(spark, folder).collect()]


def check(found, texts):
    assert sorted(r[0] for r in found) == sorted(texts)
    for key, counts, digest, spans in found:
        *numbers, listed = expected(texts[key])
        assert (counts, digest) == (tuple(numbers), hashlib.sha256(listed.encode()).hexdigest()), texts[key]
        assert ",".join(s for s in spans.split(",") if not s.startswith("term:")) == listed


def write(spark, tmp_path, texts):
    rows = [(i, text, None, None, None, "x", 1) for i, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_odd_and_small_documents(spark, odd_dir, odd_texts, small_dir):
    check(answers(spark, odd_dir), odd_texts)
    check(answers(spark, small_dir), {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()})


def test_forms_at_their_limits(spark, tmp_path):
    texts = dict(enumerate([
        None, "", "a@b.c", "a@b.c_d@e.f", "a@b.c.@d.e..f", "é a.b@c-d.e.f é x@y x@y.", "𝒳 me@home.org 𝒳 1.2.3.4",
        "1.2.3.4.5.6.7.8 256.1.1.1 000255.0.0.0001 1.2.3 999.1.2.3.4", "4111 1111 1111 1111, 4111-1111-1111-1112 4111 1111  1111 1111",
        "4111111111111111" * 2, "+1 (555) 555-0100 +1 (555)) +12 +123456789 +1234567890123456 ++44 20.7946.0018-", "+1 2+3 4 5 6 7 8 9 0 1",
        "w" * 3_000, "7" * 3_000, "a@b" * 500, "a@b" + ".c" * 1_000, "me@home.org +1 555 555 0100 " * 900, "0 " * 1_000, "1." * 1_001, "+1(((" * 500,
    ]))
    check(answers(spark, write(spark, tmp_path, texts)), texts)


def test_very_long_texts(spark, tmp_path):
    texts = {1: "w" * 400_000, 2: "7" * 400_000, 3: "a@b" + ".c" * 200_000, 4: "1.1.1.1 " * 20_000, 5: "0 " * 200_000}
    found = {r[0]: r[1] for r in answers(spark, write(spark, tmp_path, texts))}
    assert found == {1: (0, 0, 0, 0), 2: (0, 0, 0, 0), 3: (1, 0, 0, 0), 4: (0, 20_000, 0, 0), 5: (0, 0, 0, 0)}


def test_words_that_reveal_someone(spark, tmp_path):
    draw = random.Random(4)
    around = [" ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(15)) for _ in range(60)]
    texts = {i: f"{a} Quillfeather wrote to quill@example.org and {a}" for i, a in enumerate(around[:6])}
    texts |= {20 + i: f"{a} she wrote to him and {a}" for i, a in enumerate(around[6:40])}
    # Copies of one passage show nothing about the words in it.
    texts |= {60 + i: "Onceler stood by +1 555 555 0199 alone" for i in range(30)}
    texts[99] = "It was Quillfeather, not Onceler. quillfeather's hat"
    folder = write(spark, tmp_path, texts)
    found = answers(spark, folder)
    check(found, texts)
    terms = {key: [texts[key][slice(*map(int, s.split(":")[1:]))] for s in spans.split(",") if s.startswith("term:")] for key, _, _, spans in found}
    assert all(terms[i] == ["Quillfeather"] for i in range(6)) and terms[99] == ["Quillfeather", "quillfeather"]
    assert not any(terms[i] for i in texts if 6 < i < 99)

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = disclosure.sanitise(docs, f"{tmp_path}/work")
    assert clean.schema == docs.schema
    clean = {r.doc_id: r.text for r in clean.collect()}
    assert "quill" not in clean[0].lower() and "[email]" in clean[0] and clean[20] == texts[20]
    assert clean[60] == "Onceler stood by [phone] alone"


def test_no_documents(spark, tmp_path):
    assert answers(spark, write(spark, tmp_path, {})) == []


@pytest.mark.parametrize("number", ["4111111111111111", "5500005555555559", "4222222222222"])
def test_check_digits(number):
    assert luhn(number)
