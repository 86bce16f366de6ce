"""Personal data in a text, and made-up values of the same kind and format."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

EMAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: What may stand between the digits of a phone number.
_GAP = r" .()/ ‐-–-"
#: Where numbers can be: a quick look before the exact one.
DIGITS = re.compile(rf"[+(\d][\d{_GAP}]{{5,}}\d")
_DATE = r"(?:\d\d?[./-]\d\d?[./-](?:19|20)\d\d|(?:19|20)\d\d[./-]\d\d?[./-]\d\d?)(?!\d)"
NUMBER = re.compile(
    rf"(?P<ip>(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\d|\.\d))"
    r"|(?P<card>(?<![\d.+-])(?!00)(?:\d{13,19}|\d{4}([ -])\d{4}\3\d{4}\3\d{4}|\d{4}([ -])\d{6}\4\d{5})(?![\d-]))"
    rf"|(?P<phone>(?<![0-9A-Za-z_+])(?<!\d[.,-])(?!{_DATE})(?:"
    # With a country code, in any grouping.
    rf"(?:\+|00[ -]?)(?:[17](?:[{_GAP}]{{0,3}}\d){{10}}|[2-9](?:[{_GAP}]{{0,3}}\d){{7,14}})"
    # With a leading 0 or an area code in brackets, in any grouping.
    rf"|(?:\(0\)[ ]?|\(?0)[1-9](?:[{_GAP}]{{0,3}}\d){{7,10}}(?!-\d(?!\d))"
    rf"|(?:[178][ -]?)?\((?!(?:19|20)\d\d\))\d{{2,5}}\)(?:[{_GAP}]{{0,2}}\d){{6,9}}"
    # Groups that look like neither a date nor a large number.
    r"|(?:1[ .-])?\d{2,4}[ .-]\d{3}[ .-]\d{4}|(?=(?:-?\d){9,12}(?![\d-]))\d{1,5}(?:-\d{2,5}){2,4}(?!-)|1[3-9]\d(?:[ -]?\d{4}){2}"
    r")(?!\d))"
)
#: After one of these words, any six to fifteen digits are a phone number.
CALLED = re.compile(r"(?i)(?:\b(?:tel|telephone|phone|call|fax|mobile|cell|whatsapp|telefon|handy|téléphone|teléfono|móvil|тел|телефон)|电话|電話|手机|手機|전화)[\s.::№#]*\Z")
ANY_PHONE = re.compile(rf"(?!{_DATE})\(?\d(?:[{_GAP}]{{0,2}}\d){{5,14}}(?!\d)")
#: A value that something is set to: with letters and digits, or long.  Lines to fill in have neither.
SETTING = re.compile(
    r"[=::]>?\s*(?:(?:Bearer|Basic)\s+)?[\"'`]?"
    r"((?=[^\s\"'`,;&<>]*[A-Za-z])(?=[^\s\"'`,;&<>]*[0-9])[^\s\"'`,;&<>]{7,}[^\s\"'`,;&<>.!?)\]}]|(?=[_+/.=~-]*[A-Za-z0-9])[\w+/.=~-]{15,}[\w+/=-])",
    re.ASCII,
)
#: Names of settings that hold secrets, with what may stand before and after the word.
SECRET = re.compile(r"(?i)(?:token|secret|passw(?:or)?d|passwort|passphrase|pwd|(?:api|access|private|auth)[ _-]?key|authorization|contraseña|mot de passe|пароль|密码|密碼)(?:[_-]\w{1,20})?[\"'`]?\s*\Z")
#: Titles that announce a name, by the gender they tell.
TITLES = {
    "m": "Mr Herr Herrn Monsieur Señor Sr Sir Signor господин г-н السيد",
    "f": "Mrs Ms Miss Frau Madame Mme Señora Sra Signora госпожа г-жа السيدة",
    "": "Dr Prof Doctor Professor الدكتور",
}
GENDER = {title: gender for gender, titles in TITLES.items() for title in titles.split()}
#: Other words that announce a name.
CUES = (
    "My name is", "my name is", "Name:", "name:", "Dear", "Contact:", "Author:", "Signed,", "Regards,", "regards,", "Sincerely,",
    "Ich heiße", "ich heiße", "Mein Name ist", "mein Name ist", "Je m'appelle", "je m'appelle", "Me llamo", "me llamo", "Меня зовут", "меня зовут",
)
#: Given names that are no other words: before a further name they need no announcement.
GIVEN = frozenset((
    "James John Robert Michael William David Richard Joseph Thomas Charles Christopher Daniel Matthew Anthony Steven Andrew Paul Joshua Kevin Brian "
    "George Edward Peter Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Margaret Sandra Emily Michelle Laura Anna "
    "Maria Julia Hans Jürgen Wolfgang Klaus Stefan Andreas Ursula Sabine Petra Monika Jean Pierre Jacques François Nicolas Philippe Isabelle Nathalie "
    "Sylvie José Juan Carlos Luis Miguel Javier Carmen Ana Lucía Иван Сергей Александр Дмитрий Андрей Алексей Владимир Михаил Анна Мария Елена Ольга "
    "Наталья Татьяна Ирина Mohammed Muhammad Ahmed Fatima Priya Rahul"
).split())


def _any_word(words: list[str]) -> str:
    """A pattern for ``words``, longest first, that begins with the set of their first letters: the search skips all others."""
    by_first: dict[str, list[str]] = {}
    for word in sorted(words, key=len, reverse=True):
        by_first.setdefault(word[0], []).append(re.escape(word[1:]))
    rest = "|".join(f"(?<={first})(?:{'|'.join(ends)})" for first, ends in by_first.items())
    return rf"[{''.join(by_first)}](?<!\w\w)(?:{rest})(?:(?<=:)|(?!\w))"


ANNOUNCED = re.compile(rf"{_any_word([*GENDER, *CUES, *GIVEN])}(?P<gap>\.?\s*)")
NAME_PART = re.compile(r"(?:(?<=[^\W\d_])[-'’]|[ ])?(?:([^\W\d_]{2,})|[^\W\d_]\b\.?)")
#: Small words inside family names, and words after a cue that are no names.
PARTICLES = frozenset("van von der den de del della di da dos la le bin ibn al el zu".split())
NO_NAMES = frozenset("Sir Madam All Customer Customers Team Friend Friends Colleague Colleagues Reader Readers God Lord None Unknown The Hiring Editor Not".split())
_HAN = "一-鿿"
_SURNAME = (
    "(?:欧阳|歐陽|司马|司馬|上官|诸葛|諸葛|[王李张刘陈杨黄赵吴周徐孙马朱胡郭何高林罗郑梁谢宋唐许韩冯邓曹彭曾肖田董袁潘于蒋蔡余杜叶程苏魏吕丁任沈姚卢姜崔钟谭陆汪范金石廖贾夏韦付方"
    "白邹孟熊秦邱江尹薛闫段雷侯龙史陶黎贺顾毛郝龚邵万钱严覃武戴莫孔向汤張劉陳楊黃趙吳孫馬羅鄭謝許韓馮鄧蕭葉蘇呂盧鍾譚陸賈鄒龍賀顧龔萬錢嚴湯])"
)
#: Names in scripts without capitals, told by a title after them or a cue before them: family name, then given name.
UNCASED = re.compile(
    rf"(?:(?:姓名|名字|联系人|聯絡人|作者|收件人)(?:是|\s*[::])\s*|我叫|名叫|叫做)({_SURNAME})((?:(?![今是的在来來了和有与與及说說就也都从為为])[{_HAN}]){{1,2}})"
    rf"|({_SURNAME})([{_HAN}]{{0,2}})(?=先生|女士|小姐|太太|教授|博士|医生|醫生|老师|老師|同学|同學|经理|經理|主任)"
    rf"|(?<![{_HAN}々])([{_HAN}々]{{2,4}})(?<![者師屋員生達客手])()(?=さん)"
    r"|(?<![가-힣])([김이박최정강조윤장임한오서신권황안송류전홍고문양손배백허유남심노])([가-힣]{1,2})(?=[ ]?(?:씨|님|선생|교수|박사))"
)
EAST_ASIAN = re.compile(f"[{_HAN}가-힣]")
#: First and last letter of scripts whose made-up names are any letters, and from how many they are drawn.
LETTERS = (("一", "鿿", 0x5200), ("가", "힣", 11172), ("ء", "ي", 26))
#: Sounds of made-up names by script: first letters, vowels, and endings of male and female given names and of family names.
SOUNDS = {
    "latin": ("bdfgklmnprstv", "aeiou", {"given-m": "nrs", "given-f": "a", "given": "e", "family": "klt"}),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу", {"given-m": "нрс", "given-f": "а", "given": "е", "family": "влк"}),
}
#: Country codes at the start of a number.
COUNTRY = re.compile(r"^(?:00)?(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
#: After so many attempts a made-up number gets longer.
NUMBER_ATTEMPTS = 8


class Found(NamedTuple):
    start: int
    end: int
    kind: str
    value: str  # equal for all ways to write the same entity


def passes_luhn(digits: str) -> bool:
    own = [int(d) for d in reversed(digits)]
    return sum(own[::2] + [sum(divmod(2 * d, 10)) for d in own[1::2]]) % 10 == 0


def _name_words(text: str, at: int) -> list[str]:
    """The words of the name that starts at ``at``."""
    words: list[str] = []
    while (m := NAME_PART.match(text, at)) and m[0]:
        word = m[1]
        if word is None:
            if not m[0].strip(" -'’")[0].isupper():
                break
        elif word in GENDER or word in NO_NAMES:
            break
        elif word[0].isupper() or (word[0].upper() == word[0].lower() and len(words) < 2):
            words.append(word)
        elif word not in PARTICLES:
            break
        at = m.end()
    return words


def _names(text: str) -> Iterator[Found]:
    kinds: dict[str, str] = {}
    for m in ANNOUNCED.finditer(text):
        cue = text[m.start() : m.start("gap")]
        given = cue in GIVEN
        words = _name_words(text, m.start() if given else m.end())
        if given and len(words) < 2:
            continue
        gender = GENDER.get(cue, "")
        for i, word in enumerate(words):
            family = i == len(words) - 1 and (i > 0 or cue in GENDER)
            kinds.setdefault(word, "family" if family else f"given-{gender}".rstrip("-"))
    if kinds:
        # Later mentions without a title refer to the same person.
        for m in re.finditer(rf"\b(?:{'|'.join(map(re.escape, sorted(kinds, key=len, reverse=True)))})\b", text):
            yield Found(m.start(), m.end(), kinds[m[0]], m[0].lower())


def _uncased_names(text: str) -> Iterator[Found]:
    parts: dict[str, int] = {}
    for m in UNCASED.finditer(text):
        first = next(i for i in range(1, 9, 2) if m[i])
        start, middle, end = m.start(first), m.end(first), m.end(first + 1)
        yield Found(start, middle, "family", text[start:middle])
        if end > middle:
            yield Found(middle, end, "given", text[middle:end])
            parts[text[start:end]] = middle - start
    if parts:
        for m in re.finditer("|".join(sorted(parts, key=len, reverse=True)), text):
            middle = m.start() + parts[m[0]]
            yield Found(m.start(), middle, "family", text[m.start() : middle])
            yield Found(middle, m.end(), "given", text[middle : m.end()])


def _in_digits(text: str) -> Iterator[Found]:
    for run in DIGITS.finditer(text):
        at, end = run.start(), run.end() + 2
        called = CALLED.search(text, max(0, at - 20), at)
        while m := NUMBER.match(text, at, end) or (called and ANY_PHONE.match(text, at, end)) or NUMBER.search(text, at, end):
            at, called = m.end(), None
            kind = m.lastgroup or "phone"
            digits = _number(m[0], kind)
            if kind != "card":
                yield Found(*m.span(), kind, m[0] if kind == "ip" else digits)
            elif digits[0] in "3456" and passes_luhn(digits):
                yield Found(*m.span(), kind, digits)


def _number(original: str, kind: str) -> str:
    """The digits that tell a number from others, however it is written."""
    digits = re.sub(r"\D", "", original)
    if kind != "phone":
        return digits
    if original[0] == "+" or original.startswith("00"):
        digits = COUNTRY.sub("", digits)
    # Ten digits without what is dialled before them; a number of zeros stays one.
    return digits.lstrip("0")[-10:] or digits


def find_entities(text: str) -> list[Found]:
    """Emails, IP addresses, payment cards, phone numbers, secrets and announced names, in order, without overlaps."""
    found = []
    if "@" in text:
        found += [Found(*m.span(), "email", m[0].lower()) for m in EMAIL.finditer(text)]
    found += [Found(*m.span(1), "secret", m[1].lower()) for m in SETTING.finditer(text) if SECRET.search(text, max(0, m.start() - 40), m.start())]
    found += _in_digits(text)
    found += _names(text)
    if EAST_ASIAN.search(text):
        found += _uncased_names(text)
    out: list[Found] = []
    for f in sorted(found, key=lambda f: (f.start, -f.end)):
        if not out or f.start >= out[-1].end:
            out.append(f)
    return out


def _numbers(key: str, *what: str) -> Iterator[int]:
    """An endless row of bytes that only the key's holder can reproduce."""
    block = 0
    while True:
        yield from hashlib.blake2b("\0".join([*what, str(block)]).encode(), key=hashlib.sha256(key.encode()).digest()).digest()
        block += 1


def surrogate(kind: str, value: str, attempt: int, key: str) -> str:
    """A made-up value in the place of ``value``; other attempts give other ones.

    Later attempts give longer ones, so there is always a free one.  Numbers, of which
    there are many of each length, keep theirs for more attempts.
    """
    n = _numbers(key, kind, value, str(attempt))
    if kind == "ip":
        if attempt >= NUMBER_ATTEMPTS:
            return "2001:db8:" + ":".join(f"{next(n) * 256 + next(n):x}" for _ in range(6))
        return ".".join(str(1 + next(n) % 254) for _ in range(4))
    if kind in ("card", "phone"):
        digits = "".join(str(next(n) % 10) for _ in range(len(value) + attempt // NUMBER_ATTEMPTS))
        if kind == "phone":
            return digits
        body = value[0] + digits[2:]
        return next(body + str(d) for d in range(10) if passes_luhn(body + str(d)))
    if kind in ("email", "secret"):
        name, at, domain = value.partition("@") if kind == "email" else (value, "", "")
        host, dot, top = domain.rpartition(".")
        hexadecimal = kind == "secret" and not re.search("[^0-9a-f]", value)

        def like(c: str) -> str:
            if hexadecimal:
                return "0123456789abcdef"[next(n) % 16]
            return str(next(n) % 10) if c.isdigit() else chr(97 + next(n) % 26) if c.isalpha() else c

        return "".join(map(like, name + "x" * (attempt // 2))) + at + "".join(map(like, host)) + dot + top
    for low, high, many in LETTERS:
        if low <= value[0] <= high:
            return "".join(chr(ord(low) + (next(n) * 256 + next(n)) % many) for _ in range(len(value) + attempt // 2))
    first, vowels, ends = SOUNDS["cyrillic" if "Ѐ" <= value[0] <= "ӿ" else "latin"]
    parts = [first[next(n) % len(first)] + vowels[next(n) % len(vowels)] for _ in range(2 + attempt // 2 + next(n) % 2)]
    return "".join(parts) + first[next(n) % len(first)] * (kind == "given-f") + ends[kind][next(n) % len(ends[kind])]


def in_format(original: str, kind: str, value: str) -> str:
    """Write a surrogate the way the original was written: its separators, prefix and capitals."""
    if kind in ("card", "phone"):
        own = len(_number(original, kind))
        digits, out = list(value[:own]), []
        for c in reversed(original):
            out.append(digits.pop() if c.isdigit() and digits else c)
        return "".join(reversed(out)) + value[own:]
    if original.isupper():
        return value.upper()
    return value.capitalize() if kind.startswith(("given", "family")) and original[0].isupper() else value


def replace_entities(text: str, chosen: dict[tuple[str, str], str]) -> str:
    out, end = [], 0
    for f in find_entities(text):
        out += [text[end : f.start], in_format(text[f.start : f.end], f.kind, chosen[f.kind, f.value])]
        end = f.end
    return "".join([*out, text[end:]])
