import base64
import hashlib
import random
import struct

import zstandard

from sourcehealth.llm import warc
from sourcehealth.llm.warc import read_archives, read_records, write_archives
from tests.llm.helpers import made_up_words

PAGES = "page_id long, url string, html string, payload string, own_id long"


def plain_records(rows, least):
    """Every payload compared with every other."""
    expected = []
    for page_id, _, html, *_ in rows:
        payload = (html or "").encode()
        alike = [other for other, _, text, *_ in rows if other is not None and (text or "").encode() == payload]
        original = max(alike, default=None)
        revisit = page_id is not None and len(payload) >= least and original != page_id
        expected.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                         "revisit" if revisit else "response", original if revisit else None))
    return sorted(expected, key=repr)


def number(urn):
    return int(urn.rpartition(":")[2]) if urn and urn.startswith("urn:page:") and urn[9:].isdigit() else None


def made_up_pages():
    rng = random.Random(3)
    texts = ["<p>" + " ".join(made_up_words(i, rng.randrange(5, 400))) for i in range(60)]
    texts += [None, "", "short", "\r\n\r\nWARC/1.1\r\n", "é漢\U0001f600 " * 9, warc.EMPTY_FRAME * 3, "x" * 3_000_000, texts[0], texts[0], texts[1], None, "short"]
    rows = [(i * 7 % 97, f"https://a.example/{i}", text, "own", 1) for i, text in enumerate(texts)]
    return rows + [(500, None, "no address", None, None), (501, "http://b/ x\r\ny\tz", "odd address", None, None),
                   (None, "http://c/", texts[0], None, None), (None, "http://c/", "only without id", None, None)]


def test_archives_hold_every_page(spark, tmp_path):
    rows = made_up_pages()
    for least in (0, 10):
        folder = str(tmp_path / str(least))
        write_archives(spark.createDataFrame(rows, PAGES).repartition(5), folder, least, archive_bytes=100_000)
        found = read_archives(spark, folder).collect()
        assert sorted(((number(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to)) for r in found), key=repr) \
            == plain_records(rows, least)
        payloads = {row[0]: (row[2] or "").encode() for row in rows}
        assert all(bytes(r.payload) == payloads[number(r.record_id)] for r in found if r.record_type == "response" and number(r.record_id) is not None)
        assert all(r.payload is None for r in found if r.record_type == "revisit")
        addresses = {number(r.record_id): r.target_uri for r in found}
        assert addresses[500] is None and addresses[501] == "http://b/%20x%0D%0Ay%09z"
        assert len({r.record_id for r in found}) == len(rows)


def test_an_archive_opens_with_its_dictionary_and_each_record_is_a_frame(spark, tmp_path):
    rows = [(i, "http://a/", "<html><body class=page>" + " ".join(made_up_words(i, 80, 300)), None, None) for i in range(400)]
    write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / "a"))
    archives = [path.read_bytes() for path in (tmp_path / "a").glob("part-*")]
    for archive in archives:
        mark, size = struct.unpack("<II", archive[:8])
        assert mark == 0x184D2A5D
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8 : 8 + size]))
        first = archive[8 + size + 8 :]
        assert reader.decompressobj().decompress(first).count(b"WARC/1.1") == 1
    plain = sum(len(zstandard.compress(row[2].encode(), 6)) for row in rows)
    assert sum(map(len, archives)) - len(archives) * warc.DICTIONARY_BYTES < plain


def test_reads_other_records_and_compressed_dictionaries():
    made = [warc.record(f"urn:page:{i}", "http://a/", b"page %d" % i * 50, None, "2026-01-01T00:00:00Z") for i in range(200)]
    info = b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    dictionary = zstandard.train_dictionary(2000, made)
    packed = zstandard.compress(dictionary.as_bytes())
    frames = [zstandard.ZstdCompressor(dict_data=dictionary).compress(own) for own in [info, *made]]
    archive = struct.pack("<II", warc.DICTIONARY_FRAME, len(packed)) + packed + b"".join(frames)
    assert [row[0] for row in read_records(archive)] == [f"urn:page:{i}" for i in range(200)]


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).collect() == []
