"""Very long, nested and damaged input; all of it is made up for these tests."""

from __future__ import annotations

import os
import time

import pytest

from pulsetags.llm import main_text, packing

WEIGHTS = {"p": 1.0, "li": 0.5, "h1": 0.8, "body": -1.0, "div": -0.5}


@pytest.mark.parametrize("page", ["<div " * 200_000, "<div>" * 200_000, "<b><i>" * 100_000 + "x", "<a href=\"" * 100_000, "<p>word</b></i>" * 70_000,
                                  "<a title='" * 60_000 + ">" + "<!--" * 100_000, "< " * 500_000])
def test_damaged_pages_take_about_a_second(page):
    start = time.process_time()
    main_text.best_region(page, WEIGHTS)
    assert time.process_time() - start < 6


def test_comments_inside_an_article_cost_no_text():
    first, last = " ".join(f"a{i}" for i in range(30)), " ".join(f"b{i}" for i in range(60))
    comments = "<ul class='comments'>" + "<li><b>me</b> said so</li>" * 100 + "</ul>"
    page = f"<body><nav><a>Menu</a></nav><article><h1>Title</h1><p>{first}</p>{comments}<p>{last}</p></article></body>"
    assert main_text.best_region(page, WEIGHTS) == f"Title {first} {last}"


def test_attributes_may_hold_tags():
    assert main_text.best_region("<p title=\"a <b> c\" id='x>y'>one &amp; two</p>", WEIGHTS) == "one & two"


def test_long_white_space_gets_the_same_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = packing.load_slow_encoder(path)
    for text in ("a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "a  b\n\n c"):
        assert packing.token_ids(text, path).tolist() == plain.encode(text, add_special_tokens=False).ids
