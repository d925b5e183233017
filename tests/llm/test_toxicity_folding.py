"""Words written with look-alike letters and substitutes count like the plain ones. All words are made up for the test."""

from __future__ import annotations

import pytest

from skyledger.llm.toxicity import Lexicon, fold

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def density(lexicon: Lexicon, text: str) -> float:
    return lexicon.density(text, lexicon.automaton())


@pytest.mark.parametrize("alike", ["аЬсԁеքցһіјкӀмոорԛгѕтսѵѡхуᴢ", "ΑВСԁЕϜԌНιЈКƖМΝОРգᎡЅТυνԜХΥΖ", "ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ"])
def test_look_alikes_of_every_letter(alike):
    for letter, other in zip(LETTERS, alike, strict=True):
        lexicon = Lexicon({f"gro{letter}ble ": 3.0})
        assert density(lexicon, f"you gro{other}ble there") == density(lexicon, f"you gro{letter}ble there") > 0, letter


@pytest.mark.parametrize(("word", "written"), [
    ("idiot", "idio7"), ("worthless", "worthle55"), ("worthless", "worthle$$"), ("worthless", "worth1ess"), ("clown", "c1own"),
    ("loser", "1oser"), ("loser", "1053r"), ("idiot", "1d1ot"), ("clown", "CLOWN"),
])
def test_substitutes_anywhere_in_a_word(word, written):
    lexicon = Lexicon({f"{word} ": 3.0}, {("not", f"{word} ")})
    assert density(lexicon, f"you {written}, go") == density(lexicon, f"you {word}, go") > 0
    assert density(lexicon, f"you are not {written}") == 0


def test_numbers_stay_numbers():
    assert fold("in 1455, $50 @ 7") == "in 1455, $50 @ 7"
