"""Per-text code against brute force and other libraries.  All texts are made up for the tests."""

from __future__ import annotations

import gzip
import os
import random
from unittest import mock

import numpy as np
import tiktoken

from cardmart.llm import bpe, decontaminate, entities, warc
from cardmart.llm.shingles import shingle_set


def test_encoder_agrees_with_tiktoken():
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    expected = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = bpe.Encoder(ranks)
    rng = random.Random(5)
    letters = " \n\t\x1c\xa0　'sdtreabcABCéñßЖ中文²½9３🙂.,!-_́"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 15))) for _ in range(3000)]
    texts += ["a" * 20_000, "ab" * 5000, " " * 3000 + "x", "don't stop.\n\nIt's  fine ", "aaaaaaab" * 500, "<|endoftext|>"]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected.encode_ordinary(text), repr(text[:40])
    assert encoder.encode(None) == b""


def test_shingles_follow_words_not_spacing():
    assert len(shingle_set(None)) == len(shingle_set(" \n\t")) == 0
    assert len(shingle_set("one two")) == 1
    assert shingle_set("One  TWO\nthree four five six").tolist() == shingle_set("one two three four five six").tolist()
    assert len(shingle_set("a b c d e f g a b c d e")) == 7 and len(shingle_set("x " * 50)) == 1
    assert shingle_set("a b").tolist() != shingle_set("b a").tolist()


def slow_scores(pattern: str, text: str) -> list[int]:
    row = [0] * (len(text) + 1)
    for i, char in enumerate(pattern, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (char != other)))
        row = new
    return row[1:]


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(500):
        pattern = "".join(rng.choice("abc") for _ in range(rng.randint(1, 90)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 40)))
        assert list(decontaminate.last_row_scores(pattern, text)) == slow_scores(pattern, text)


def test_items_are_found_with_edits_and_not_beyond():
    item = "The quick brown fox jumps over the lazy dog near the old stone bridge today"
    matcher = decontaminate.ItemMatcher([(7, item)])
    start = "Some words first. "
    edited = item.upper().replace("QUICK", "QUIK").replace("LAZY DOG", "LAZY\nDOGS")
    (found,) = matcher.matches(start + edited + " and more")
    assert found == (7, len(start), len(start + edited), 2)
    assert [m[0] for m in matcher.matches(item + " " + item)] == [7, 7]
    assert not list(matcher.matches(item[:50])) and not list(matcher.matches(""))


def test_short_items_are_found_as_whole_words():
    matcher = decontaminate.ItemMatcher([(1, "Who is Bob"), (2, "太阳为什么是圆的")])
    assert list(matcher.matches("Oh, WHO\nIS BOB? Who is Bobby")) == [(1, 4, 14, 0)]
    assert list(matcher.matches("他问太阳为什么是圆的吗")) == [(2, 2, 10, 0)]


def test_repetitive_text_is_compared_once():
    item = "What is the largest planet? " + "-" * 60 + " Jupiter is the answer here."
    matcher = decontaminate.ItemMatcher([(1, item)])
    line = "-" * 20_000
    assert list(matcher.matches(line + item + line)) == [(1, len(line), len(line + item), 0)]
    with mock.patch.object(decontaminate, "last_row_scores", wraps=decontaminate.last_row_scores) as compared:
        assert not list(matcher.matches(line))
    assert compared.call_count == 1


def test_surrogates_keep_format_and_identity():
    key = b"test key"

    def masked(text: str) -> str:
        for e in reversed(entities.detect(text)):
            new = entities.surrogate(e.kind, e.canonical, key)
            text = text[:e.start] + entities.render(text[e.start:e.end], e.kind, new) + text[e.end:]
        return text

    one, two = masked("Call +1 (269) 555-0100 now").split("Call ")[1], masked("Call 269-555-0100 now")
    assert "555-0100" not in one + two
    assert [c for c in one if c.isdigit()][1:] == [c for c in two if c.isdigit()]
    card = masked("4111 1111 1111 1111")
    assert card != "4111 1111 1111 1111" and entities.luhn_remainder(card.replace(" ", "")) == 0 and card[4] == " "
    name = masked("Dear Mrs. Anna Keller,").split()[2]
    assert name.lower() in entities.GIVEN_NAMES["latin female"].lower().split()
    assert masked("version 3.0 of 1234 things") == "version 3.0 of 1234 things"
    for size in (1, 2, 7, 1000):
        assert sorted(entities.permute(i, size, key) for i in range(size)) == list(range(size))


def test_personal_data_of_many_countries_is_found():
    """Numbers and names are made up for the test or published as examples."""
    def found(text: str) -> list[tuple[str, str]]:
        return [(e.kind, text[e.start:e.end]) for e in entities.detect(text)]

    for kind, values in {
        "phone": ["+33 1 23 45 67 89", "+44 20 7946 0958", "2695550100", "01 23 45 67 89", "030 12345678", "+49 (0)30 12345678",
                  "612 345 678", "0171/2345678", "+34 612 345 678", "0033 1 23 45 67 89", "+1 (269) 555-0100"],
        "card": ["378282246310005", "3782 822463 10005", "4222222222222", "4111 1111 1111 1111", "6304000000000000000"],
        "iban": ["DE89 3704 0044 0532 0130 00", "FR1420041010050500013M02606", "ES91 2100 0418 4502 0005 1332"],
        "ipv6": ["2001:db8::8a2e:370:7334", "fe80::1"]}.items():
        for value in values:
            assert found(f"See {value} BIC, or not") == [(kind, value)] == found(f"{value}."), value
            (entity,) = entities.detect(value)
            new = entities.render(value, kind, entities.surrogate(kind, entity.canonical, b"key"))
            assert new != value, value
            assert kind == "ipv6" or [c.isalnum() for c in new] == [c.isalnum() for c in value], (value, new)
            assert kind not in ("card", "iban") or found(new) == [(kind, new)], (value, new)
    assert len({entities.detect(t)[0].canonical for t in ("+33 1 23 45 67 89", "01 23 45 67 89", "+33 (0)1.23.45.67.89")}) == 1
    assert found("by Olivia Brown and Jürgen Weiß") == [("name", w) for w in ("Olivia", "Brown", "Jürgen", "Weiß")]
    for text in ("on 01.02.2024 12:30:45", "at 1700000000 or 1700000000123", "std::vector x :: y", "of 10 000 000 and 3.14159265358"):
        assert not found(text), text


def test_warc_records_refer_to_their_response():
    page = b"<html lang=de><title>A &amp; B</title><script>x()</script><p>One<br>two <a href='/n'>three</a></html>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
    record = (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\n"
              b"WARC-Date: 2024-01-01T00:00:00Z\r\nContent-Length: %d\r\n\r\n" % len(http)) + http + b"\r\n\r\n"
    metadata, conversion = warc.derive(record)
    assert conversion["block"].decode() == "A & B\nOne\ntwo three"
    assert b"title: A & B" in metadata["block"] and b"outlink: /n" in metadata["block"]
    for derived in (metadata, conversion):
        assert derived["refers_to"] == "<urn:uuid:1>" and derived["source_digest"] == warc.digest(page)
        assert derived["block_digest"] == warc.digest(derived["block"])
        assert b"WARC-Refers-To: <urn:uuid:1>" in derived["record"]
    for odd in (None, b"", b"junk", record.replace(b"response", b"request", 1)):
        assert not list(warc.derive(odd))


def test_warc_headers_are_kept_and_transfer_is_undone():
    page = "<html><p>Grüße</p></html>".encode()
    packed = gzip.compress(page)
    chunked = b"5\r\n" + packed[:5] + b"\r\n%x;note=1\r\n" % (len(packed) - 5) + packed[5:] + b"\r\n0\r\n\r\n"
    http = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\nContent-Encoding: %s\r\nTransfer-Encoding: chunked\r\n\r\n"
    head = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\nWARC-IP-Address: 192.0.2.1\r\n\r\n"
    for payload in (chunked, packed, page):
        metadata, conversion = warc.derive(head + http % b"gzip" + payload + b"\r\n\r\n")
        assert conversion["block"].decode() == "Grüße"
        for line in (b"http-set-cookie: a=1", b"http-set-cookie: b=2", b"source-warc-ip-address: 192.0.2.1"):
            assert line in metadata["block"].split(b"\r\n")
    assert [r["warc_type"] for r in warc.derive(head + http % b"br" + b"??")] == ["metadata"]


def test_warc_media_types_and_charsets_of_pages():
    head = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:3>\r\n\r\nHTTP/1.1 200 OK\r\nContent-Type: "
    page = "<html><META http-equiv=x content='text/html; charset=ISO-8859-1'><p>Grüße</p>".encode("latin-1")
    for kind, text in ((b"Text/HTML", "Grüße"), (b"TEXT/Plain; Charset=Latin-1", page.decode("latin-1"))):
        _, conversion = warc.derive(head + kind + b"\r\n\r\n" + page + b"\r\n\r\n")
        assert conversion["block"].decode() == text


def test_pieces_merged_side_by_side_equal_those_merged_alone():
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    words = [" unfamiliarnesses", "aaaaaaaaaaaaaaaaa", "!", " naïvetés", "\x00\x01", "日本語日本語", "-" * 64, "abababababab"]
    pieces = [f"{word}{number}".encode() for number in range(50) for word in words]
    expected = [np.array(bpe.encode_piece(piece, ranks), "<u4").tobytes() for piece in pieces if piece not in ranks]
    assert bpe.encode_pieces([piece for piece in pieces if piece not in ranks], bpe.PairTable(ranks)) == expected
    assert bpe.encode_pieces([], bpe.PairTable(ranks)) == []
