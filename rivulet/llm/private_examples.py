"""Labelled sentences, all made up, that teach which candidates are personal data.

Each template is filled with several numbers of each of its forms.  Templates and
forms are dealt into three parts: one to train on, one to set the threshold, and one
that only tests use.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

PARTS = ("training", "calibration", "test")

#: In number forms, 9 stands for any digit, 2 for any but 0 and 1, and C for a card number of 16 digits.
PHONES = (
    "299-299-9999", "0999 299 9999", "(299) 299-9999", "299.299.9999", "099/2999999", "(099) 299-9999", "099 299 99 99", "0049 99 2999999",
    "1-299-299-9999", "099-2999999", "299 299 9999", "(0999) 299999",
)
#: Too short or too plain to be told from other numbers without a word before them.
PLAIN_PHONES = ("2999999", "0999299999", "299-9999", "2999999999", "299 9999", "0992999999")
CARDS = ("C.C.C.C", "C/C/C/C", "C  C  C  C")
ADDRESSES = ("10,9,9,9", "192,168,9,99", "172,16,9,9")
MAILS = (
    "kim [at] example.net", "jo(at)example.org", "lee[at]example[dot]co", "pat (at) example (dot) com", "sam [at] mail.example [dot] org",
    "max.roe[at]example.com", "ann at example dot org", "b.lee (at) example.net", "ida[at]example[dot]org",
)
OTHERS = (
    "2999999", "1989-2003", "29999999", "(1914-1918)", "2999000", "1995-2009", "2 999 000", "2024-01-05 10 30", "299999999999", "1999/2000 99",
    "2,999,999,999", "978-3-16-999999-9", "2024/11/29 99", "2.999.999.000", "2999999-99", "12.05.1998", "299 999 999", "1200000", "29999/9999999",
    "2999999999", "48 51 30 2 21 8",
)
#: Words around a number, by the kind of what they hold; None holds none.
SENTENCES = (
    ("phone", PHONES + PLAIN_PHONES, (
        "Phone: {}", "call {} today", "Tel. {}", "my cell is {}", "fax {}", "ring me: {}", "mobile {}", "Telefon {}", "Call me at {} after six",
        "Teléfono: {}", "please dial {}", "tél. {}", "text me on {}", "reach us by phone on {}", "Telephone {} or write",
    )),
    ("phone", PHONES, ("He wrote {} on it", "{} is her number", "You can get me under {}", "Kim Roe, {}", "office hours, {}", "leave word with {} please")),
    ("card", CARDS, ("Card {}", "Visa: {}", "paid by {}", "my credit card is {}", "Karte {}", "charge {} for it")),
    ("ip", ADDRESSES, ("IP {}", "host {}", "server at {}", "the address {} is ours", "IP address: {}", "ping {} first")),
    ("email", MAILS, (
        "write to {}", "Mail {} now", "{}", "{} replies fast", "the login is {}", "ask {} about it", "E-mail: {}", "contact {} for more", "bring it to {} soon",
    )),
    (None, OTHERS, (
        "order {} is late", "hostile takeover worth {} dollars", "made from {} in two towns", "card catalogue entry {}", "He called for {} more votes",
        "ISBN {}", "part {} fits", "serial {}", "a telescope that saw {} stars", "population {}", "built {}", "invoice no. {} is due", "number {} in the list",
        "the celled walls of {}", "about {} people came", "token {}", "they hosted {} guests", "item {} of the catalogue", "a debt of {} euros",
        "the callous rule of {}", "version {} is out",
    )),
    (None, ("1,2,3,4", "10,20,30,40", "1,200,300,400", "12,250,9,7"), ("values {}", "sizes {}", "sold {}", "the numbers {} won", "rows {}", "steps of {}")),
    (None, ("meet [at] noon", "two @ five", "user@home", "stay (at) home", "look at this dot", "see [at] www", "him at example.org", "us at noon. Then"), (
        "{}", "we {}", "they {} again", "please {}", "so {}", "and {}",
    )),
)


def card_number(rng: random.Random) -> str:
    """Sixteen digits with a valid check digit."""
    digits = [4, *(rng.randrange(10) for _ in range(14))]
    doubled = sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits))
    return "".join(map(str, [*digits, -doubled % 10]))


def filled(form: str, rng: random.Random) -> str:
    """A form with its digits drawn."""
    number = card_number(rng)
    for i in range(0, 16, 4):
        form = form.replace("C", number[i : i + 4], 1)
    if "@" in form or form[0].isalpha() or number[:4] in form:
        return form
    return "".join(str(rng.randrange(10)) if c == "9" else str(rng.randrange(2, 10)) if c == "2" and form[:2] not in ("20", "12", "10") else c for c in form)


def examples(part: str) -> Iterator[tuple[str, str | None]]:
    """(text, kind) of one part; kind is null where the text holds no personal data."""
    rng, wanted = random.Random(part), PARTS.index(part)
    for kind, forms, sentences in SENTENCES:
        for i, sentence in enumerate(sentences):
            for form in forms:
                if i % len(PARTS) == wanted:
                    yield sentence.format(filled(form, rng)), kind
