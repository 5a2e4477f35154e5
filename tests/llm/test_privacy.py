import datetime
import re

import pytest

from lodgeflow.llm import jobs
from lodgeflow.llm.privacy import pseudonymise

# All personal data here is made up.
CARD, PHONE, MAIL, ADDRESS = "4202455433173220", "+1 (958) 555-1150", "ecpdeoo.77@mail4.example.com", "64.116.183.129"


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def replaced(spark, texts, key="k"):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    rows = sorted(pseudonymise(df, key).collect())
    assert all(r["found"] == "x" for r in rows)
    return [r["text"] for r in rows], [r["n_replaced"] for r in rows]


def test_formats_stay(spark):
    values = [CARD, "4202-4554-3317-3220", PHONE, "(274) 555-4153", "(012) 555-1234", "+49 30 1234567", MAIL, ADDRESS, "123-45-6789", "1987-02-28", "28/02/1987", "5/3/2020", "12/25/2020"]
    texts = [f"Call {v}, now." for v in values]
    new, n = replaced(spark, texts)
    assert n == [1] * len(values)
    shape = lambda t: re.sub("[a-z]", "a", re.sub(r"\d", "9", t))
    for old, now in zip(texts, new, strict=True):
        assert old != now
        if not re.search(r"/|\d+\.\d+\.", old):
            assert shape(old) == shape(now)
    assert luhn(new[0][5:21]) and new[0][5:21] == new[1][5:24].replace("-", "")
    assert all(int(x) < 256 for x in new[7][5:].split(",")[0].split("."))
    assert MAIL.split("@")[1] in new[6]


def test_equal_values_stay_linked_and_others_apart(spark):
    texts = [f"{CARD} {MAIL}\n{CARD}", f"x {PHONE} {CARD} {ADDRESS}"] + [f"(212) 555-{i:04}" for i in range(300)]
    new, n = replaced(spark, texts)
    card = new[0].split()[0]
    assert new[0].split()[2] == card and card in new[1] and n[:2] == [3, 3]
    assert len(set(new[2:])) == 300
    assert replaced(spark, texts)[0] == new != replaced(spark, texts, "other")[0]


def test_dates_share_no_pseudonym_and_keep_their_link(spark):
    days = [datetime.date(2019, 1, 1) + datetime.timedelta(days=n) for n in range(1200)]
    days += [datetime.date(1901, 1, 1), datetime.date(2096, 12, 31), datetime.date(1904, 2, 29)]
    month_first = [d for d in days if d.day > 12]
    texts = [f"{d:%d/%m/%Y}" for d in days] + [f"{d:%m/%d/%Y}" for d in month_first]
    others = [f"{d:%Y-%m-%d}" for d in days] + [f"{d:%d.%m.%Y}" for d in days] + [f"{d:%Y-%m-%d}T10:00:00" for d in days] + [f"{d.day}/{d.month}/{d.year}" for d in days]
    new, n = replaced(spark, texts + others)
    assert set(n) == {1}
    assert len(set(new[: len(texts)])) == len(texts)
    moved = [datetime.datetime.strptime(t, "%d/%m/%Y").date() for t in new[: len(days)]]
    assert [datetime.datetime.strptime(t, "%m/%d/%Y").date() for t in new[len(days) : len(texts)]] == [m for d, m in zip(days, moved) if d.day > 12]
    assert new[len(texts) :] == (
        [f"{m:%Y-%m-%d}" for m in moved] + [f"{m:%d.%m.%Y}" for m in moved] + [f"{m:%Y-%m-%d}T10:00:00" for m in moved]
        + [f"{m:%d/%m/%Y}" if len(t) == 10 else f"{m.day}/{m.month}/{m.year}" for m, t in zip(moved, others[-len(days) :])]
    )


def test_phone_numbers_keep_their_link(spark):
    new, _ = replaced(spark, ["+1 958 555 1150", "+1 958 5551150", "(958) 555-1150", "+19585551150"])
    assert len({re.sub(r"\D", "", t)[-10:] for t in new}) == 1 and new[0] != "+1 958 555 1150"


def test_long_addresses_stay_whole(spark):
    # Made up for the test.
    names = ["ab.7" * 50, "x" * 198 + "y", "x" * 198 + "z", "c%2d" * 1250, "a"]
    domains = ["example.com"] * 4 + ["a." * 20_000 + "example.com"]
    new, n = replaced(spark, [f"To {a}@{b} now" for a, b in zip(names, domains, strict=True)])
    assert n == [1] * len(names)
    for text, name, domain in zip(new, names, domains, strict=True):
        assert len(text) == len(f"To {name}@{domain} now") and text.endswith(f"@{domain} now")
    assert len(set(new)) == len(names)


def test_what_stays(spark):
    texts = [None, "", "no data", "4202455433173221", "2021-02-30", "999.1.1.1", "000-12-3456", "v1.2.3", "a@b", "x" * 200_000, "1700-01-01"]
    new, n = replaced(spark, texts)
    assert new == texts and n == [0] * len(texts)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pseudonymise(empty, "k").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents(spark, data_dir, folder):
    personal = re.compile(r"\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|[\w.]+@[\w.]+\w|\b\d+\.\d+\.\d+\.\d+\b")
    before = {r[0]: r[1] for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect()}
    after = {r["doc_id"]: r["text"] for r in jobs.pseudonymised_documents(spark, f"{data_dir}/{folder}").collect()}
    links, seen = {}, 0
    assert before.keys() == after.keys()
    for i, text in before.items():
        old, new = personal.findall(text or ""), personal.findall(after[i] or "")
        assert personal.sub("", text or "") == personal.sub("", after[i] or "")
        for a, b in zip(old, new, strict=True):
            if re.fullmatch(r"\d{16}", a) and not luhn(a):
                assert a == b
            else:
                assert a != b and links.setdefault(a, b) == b
                seen += 1
    assert seen and len(set(links.values())) == len(links)
