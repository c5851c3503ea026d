"""Labelled examples to train the secret scan on, made by rule.

Each is a short text with one planted value: keys and passwords of many forms under
a credential's name or on their own, against checksums, numbers, links and sentences that
merely mention a credential. All are invented, and equal numbers always give equal examples.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS = 8_000

WORDS = (
    "summer winter dragon monkey shadow master hunter silver orange coffee guitar purple thunder falcon river mountain correct horse "
    "battery staple garden window bridge candle pepper basil fresh contain required provide choose enter between nobody must never use "
    "each any all only kept small old good true long shared given many users people things letters characters piece report story market"
).split()
NAMES = (
    "password passwd pwd Password PASSWORD DB_PASSWORD db.password secret client_secret SECRET_KEY token auth_token TOKEN api_key "
    "API_KEY apikey access_key private_key credential authToken smtp_password"
).split()
TOPICS = "Password Passwords Secret Token Authentication Credentials Authorization password secret token authentication".split()
SIGNS = ("=", "=", " = ", ": ", ":", '="', " = \"", "='", '": "', '":"', " => '")
ENDS = ("", "\n", " ", ";", " and more", "\nnext line", ", then it", " # set by hand")


class _Drawn:
    """Values drawn by the number of the row; each use of ``salt`` draws anew."""

    def __init__(self, seed: int):
        self.salt = seed * 1000

    def number(self, below: int) -> Column:
        self.salt += 1
        return F.pmod(F.xxhash64("row", F.lit(self.salt)), F.lit(below)).cast("int")

    def one_of(self, choices: tuple | list) -> Column:
        chosen = [c if isinstance(c, Column) else F.lit(c) for c in choices]
        return F.element_at(F.array(*chosen), self.number(len(chosen)) + 1)

    def word(self) -> Column:
        return self.one_of(WORDS)

    def hexadecimal(self, length: int) -> Column:
        self.salt += 1
        return F.substring(F.sha2(F.concat_ws("-", "row", F.lit(self.salt)), 256), 1, length)

    def letters(self, length: int) -> Column:
        """Letters and digits as in base64."""
        return F.substring(F.translate(F.base64(F.unhex(self.hexadecimal(64))), "+/=", "xQ7"), 1, length)

    def digits(self, length: int) -> Column:
        return F.translate(self.hexadecimal(length), "abcdef", "174093")


def examples(spark: SparkSession, rows: int = ROWS, seed: int = 0) -> DataFrame:
    """``row``, ``text``, the ``planted`` value and ``label`` (1: a secret), about ``rows`` of them."""
    kinds = _kinds(_Drawn(seed))
    each = rows // len(kinds)
    frames = (
        spark.range(i * each, (i + 1) * each, numPartitions=1).withColumnRenamed("id", "row").select("row", text.alias("text"), value.alias("planted"), F.lit(float(label)).alias("label"))
        for i, (text, value, label) in enumerate(kinds)
    )
    return reduce(DataFrame.union, frames)


def _kinds(d: _Drawn) -> list[tuple[Column, Column, int]]:
    """Text, planted value and label of each kind of example."""
    issued = [
        F.concat(F.lit("AKIA"), F.upper(d.letters(16))), F.concat(F.lit("ghp_"), d.letters(36)), F.concat(F.lit("sk_live_"), d.letters(24)),
        F.concat(F.lit("xoxb-"), d.digits(12), F.lit("-"), d.letters(24)), F.concat(F.lit("AIza"), d.letters(35)),
    ]
    passwords = [
        F.concat(d.word(), d.digits(1)), F.concat(d.word(), d.digits(4)), F.concat(F.initcap(d.word()), d.one_of("#!@$%"), d.digits(4), d.one_of("!?*&")),
        F.concat(d.word(), d.word(), d.word()), F.concat(d.word(), d.word()), F.translate(F.concat(d.word(), d.one_of(["for", "is", "of"]), d.word()), "aeio", "4310"), d.digits(6), d.digits(8), d.letters(10),
    ]
    keys = [d.hexadecimal(40), d.hexadecimal(32), d.hexadecimal(64), F.upper(d.hexadecimal(40)), d.letters(24), d.letters(40), *issued]
    prose = lambda n: F.concat_ws(" ", *(d.word() for _ in range(n)))
    assigned = lambda value: (F.concat(prose(2), F.lit(" "), d.one_of(NAMES), d.one_of(SIGNS), value, d.one_of(ENDS)), value, 1)
    # a value in quotes needs the closing one
    quoted = lambda value: (F.concat(F.lit("{ \""), d.one_of(NAMES), F.lit('": "'), value, F.lit('", "'), d.word(), F.lit('": 1 }')), value, 1)
    bare = lambda value, label, *before: (F.concat(prose(2), F.lit(" "), d.one_of(before), value, d.one_of([" ", ". ", ", "]), prose(2)), value, label)

    password, key, own = d.one_of(passwords), d.one_of(keys), d.one_of(issued)
    checksum = d.one_of([d.hexadecimal(40), d.hexadecimal(32), d.hexadecimal(64), F.upper(d.hexadecimal(40))])
    long_number = d.one_of([d.digits(12), d.digits(16), d.digits(20), F.concat(d.digits(3), F.lit("-"), d.digits(3), F.lit("-"), d.digits(6))])
    h = d.hexadecimal(32)
    uuid = F.concat_ws("-", *(F.substring(h, i, n) for i, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    day = F.concat(F.lit("/20"), d.digits(2), F.lit("/0"), d.digits(1), F.lit("/"))
    page = F.concat(day, F.concat_ws("-", *(d.word() for _ in range(4))), d.one_of(["", "-2", "/page-3"]))
    version = F.concat_ws("-", d.word(), F.lit("v2"), d.word(), d.digits(3))
    said = d.word()
    return [
        assigned(password), quoted(password), assigned(key), quoted(key), assigned(password), assigned(key),
        (F.concat(d.one_of(["postgres", "https", "amqp", "mysql"]), F.lit("://"), d.word(), F.lit(":"), password, F.lit("@db.host/"), d.word()), password, 1),
        bare(own, 1, "", "use ", "is "),
        bare(checksum, 0, "", "in ", "commit ", "sha256 ", "md5: ", "at ", "fixed in ", "from ", "build "), bare(checksum, 0, "", "commit ", "revision ", "digest = "),
        bare(long_number, 0, "", "call ", "order ", "invoice ", "card ", "no. "), bare(uuid, 0, "", "id ", "session ", "uuid="),
        (F.concat(prose(1), F.lit(" https://www."), d.word(), F.lit(".org"), page, F.lit(" "), prose(1)), page, 0), bare(version, 0, "", "see ", "file "),
        (F.concat(d.one_of(["", "The ", "A "]), d.one_of(TOPICS), d.one_of([": ", ": ", " : "]), said, F.lit(" "), prose(3)), said, 0),
        (F.concat(prose(1), F.lit(". "), d.one_of(TOPICS), F.lit(": "), said, d.one_of([" ", ", "]), prose(2)), said, 0),
    ]
