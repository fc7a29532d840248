"""Generate synthetic annotations to bootstrap a span model when no labeled data is available.

All values are random. In a template, ``#`` is a digit, ``%`` a hexadecimal digit, ``~`` a lowercase
letter, ``^`` any letter or digit, and a trailing ``!`` the Luhn check digit.
"""

import json
from string import ascii_letters, ascii_lowercase, digits, hexdigits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    replace,
    split,
    struct,
    transform,
    translate,
    when,
)

from tillstar.llm.pii_candidates import luhn_remainder

_PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "%": hexdigits[:16],
    "~": ascii_lowercase,
    "^": ascii_letters + digits,
}

_NEUTRAL_PREFIXES = [
    "",
    "see ",
    "it is ",
    "and then ",
    "note: ",
    "from here on, ",
    'x = "',
    "one\n",
]
_NON_PII_PREFIXES = ["order ", "invoice no. ", "ISBN ", "serial: ", "tracking number "]
_NON_PII_PREFIXES += ["version ", "total "]
_DIGEST_PREFIXES = ["commit ", "sha1: ", 'md5 = "', "checksum "]
_PHONE_PREFIXES = ["call ", "Phone: ", "tel. ", "my mobile is ", "fax "]
_SSN_PREFIXES = ["SSN ", "ssn: ", "social security number "]
_CARD_PREFIXES = ["card ", "Visa: ", "card number "]
_EMAIL_PREFIXES = ["e-mail: ", "write to ", "contact "]
_SECRET_PREFIXES = [
    'token = "',
    "api_key=",
    "password: ",
    "Bearer ",
    "SECRET = '",
    "the key is ",
]
_SUFFIXES = ["", ".", " and so on", ", thanks", '"', "\nNext", "!!"]

_KEY_TEMPLATES = [
    "%" * 31 + "#",
    "#" + "%" * 39,
    "^" * 12 + "#" + "^" * 11,
    "~~_#" + "^" * 35,
]
_NUMBER_TEMPLATES = ["#" * size for size in (7, 8, 9, 10, 11, 13, 16)]

# Each group is (PII kind, prefixes, value templates). A kind of None marks hard negatives.
_TEMPLATE_GROUPS = [
    (
        "phone",
        _NEUTRAL_PREFIXES + _PHONE_PREFIXES,
        ["(###) ###-####", "###-###-####", "###.###.####"],
    ),
    (
        "phone",
        _NEUTRAL_PREFIXES + _PHONE_PREFIXES,
        ["0# ## ## ## ##", "0### #######", "0## #### ####"],
    ),
    (
        "phone",
        _NEUTRAL_PREFIXES + _PHONE_PREFIXES,
        ["+1 (###) ###-####", "+## ## #### ####", "+1-###-###-####"],
    ),
    ("phone", _PHONE_PREFIXES, ["##########", "###-####", "### ### ###"]),
    ("ssn", _NEUTRAL_PREFIXES + _SSN_PREFIXES, ["###-##-####"]),
    ("ssn", _SSN_PREFIXES, ["#########", "### ## ####"]),
    ("card", _NEUTRAL_PREFIXES + _CARD_PREFIXES, ["4###.####.####.###!"]),
    (
        "card",
        ["2031 ", "12/27 1234 ", "10.1.2.200 "],
        ["4##############!", "5### #### #### ###!"],
    ),
    ("card", _CARD_PREFIXES, ["4###############", "5###-####-####-####"]),
    (
        "ip",
        _NEUTRAL_PREFIXES + ["host "],
        ["2001:db8" + ":%%%%" * 6, "fe80::%%%%:%%%:%%%%", "2001:db8::%%"],
    ),
    (
        "email",
        _NEUTRAL_PREFIXES + _EMAIL_PREFIXES,
        ["~~~~~ [at] ~~~~~~ [dot] com", "~~~.~~~~(at)~~~~(dot)org"],
    ),
    (
        "email",
        _EMAIL_PREFIXES,
        ["~~~~~ at ~~~~~~ dot com", "~~~.~~~~ at ~~~~ dot co dot uk"],
    ),
    ("secret", _SECRET_PREFIXES, _KEY_TEMPLATES),
    (
        None,
        _NEUTRAL_PREFIXES + _DIGEST_PREFIXES,
        _KEY_TEMPLATES[:2] + ["%" * 8 + "-#%%%" * 3 + "-" + "%" * 12],
    ),
    (
        None,
        _NEUTRAL_PREFIXES,
        ["~~~~-~~~~~~-20##-~~~~~~~", "~~~~~_~~~~~~~_v#_~~~~~", _KEY_TEMPLATES[2]],
    ),
    (
        None,
        _NEUTRAL_PREFIXES + _PHONE_PREFIXES,
        ["20##-0#-1#", "1#/0#/20##", "2#.0#.19##", "19##-20##", "1#:##:##"],
    ),
    (None, _NEUTRAL_PREFIXES + _NON_PII_PREFIXES, _NUMBER_TEMPLATES),
    (
        None,
        _NEUTRAL_PREFIXES + _NON_PII_PREFIXES,
        ["## ### ###", "##.######", "978-#-###-#####-#", "##.##.###.9##"],
    ),
    (None, _NON_PII_PREFIXES, ["###-###-####", "###-##-####", "#### #### #### ####"]),
    (None, _NEUTRAL_PREFIXES, ["1##.##.1##.##", "1# 2# 3# 4# 5#"]),
    (None, _NEUTRAL_PREFIXES, ["look at ~~~~~~ dot com", "sold at ~~~~ dot net"]),
]


def generate_synthetic_annotations(spark: SparkSession, count: int = 8000) -> DataFrame:
    """Generate ``count`` short texts, each labeled with zero or one PII span in ``spans``."""

    def choose_by_hash(options: Column, *salt: Column | str) -> Column:
        return get(options, pmod(F.hash("id", *map(lit, salt)), F.size(options)))

    def fill_placeholder(character: Column, position: Column) -> Column:
        cases = (
            when(
                character == placeholder,
                choose_by_hash(split(lit(alphabet), ""), position),
            )
            for placeholder, alphabet in _PLACEHOLDER_ALPHABETS.items()
        )
        return coalesce(*cases, character)

    groups_json = json.dumps(
        [dict(zip(("kind", "leads", "masks"), group)) for group in _TEMPLATE_GROUPS]
    )
    schema = "array<struct<kind: string, leads: array<string>, masks: array<string>>>"
    group = choose_by_hash(from_json(lit(groups_json), schema), "family")
    samples = spark.range(count, numPartitions=1).select("id", inline(array(group)))
    filled_template = array_join(
        transform(split(choose_by_hash(col("masks"), "mask"), ""), fill_placeholder), ""
    )
    samples = samples.withColumns(
        {"lead": choose_by_hash(col("leads"), "lead"), "value": filled_template}
    )

    check_digit = (10 - luhn_remainder(translate("value", "!", "0"))) % 10
    value = replace("value", lit("!"), check_digit.cast("string"))
    start = length("lead").cast("long")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return samples.select(
        concat("lead", value, choose_by_hash(lit(_SUFFIXES), "ending")).alias("text"),
        array_compact(array(when(isnotnull("kind"), span))).alias("spans"),
    )
