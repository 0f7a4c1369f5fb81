"""Personal data and secrets replaced by surrogates of the same type and format.

A surrogate depends only on the secret key and the original, so one person or
number has one surrogate throughout the corpus. Numbers, addresses and tokens
are enciphered character by character within their class (digit, lower case,
upper case, hexadecimal): different originals of one format keep different
surrogates. Names come from lists of the same gender and script. People are
recognised by a title or a common given name before their surname; then every
mention of their names in the document is replaced. Within a
document, a surrogate that another original already has, or that occurs as an
original, is replaced by the next candidate.
"""

from __future__ import annotations

import re
import secrets
from collections import Counter
from hashlib import blake2b
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxpulse.llm.blocks import with_text_result

EMAIL = re.compile(r"(?<![\w.+-])([\w+-][\w.+-]{0,63})@((?:[A-Za-z0-9-]+\.)+)([A-Za-z]{2,})")
# A book number, which stays; a bank account (IBAN); a dotted address; a card number, which begins with an issuer's digits and
# has a right check digit, as timestamps and bar codes do not; or a phone number: in groups of three or four digits;
# international; with a leading zero, which dates have too; or national with pairs of digits at the end.
NUMBER = re.compile(r"(?<![\w.])(?:(?P<book>ISBN(?:-1[03])?:? ?\d[\d -]{8,15}[\dX])"
                    r"|(?P<account>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)"
                    r"|(?P<address>\d{1,3}(?:\.\d{1,3}){3})|(?P<card>(?:[3-6]\d{12,18}|2[2-7]\d{14})|(?:[3-6]\d|2[2-7])\d\d(?:[ -]\d{4}){3})"
                    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4}"
                    r"|\+\d(?:[ ./()-]{0,2}\d){7,14}"
                    r"|(?<!\d[/-])(?!\d\d(?P<mark>[./ -])\d\d?(?P=mark)\d{4}(?!\d))\(?0\d(?:[ ./()-]{0,2}\d){6,11}"
                    r"|(?:8[ -]?)?(?:\(\d{3}\)|\d{2,3})[ .-]?\d{3}[ .-]\d\d[ .-]\d\d))(?![\w]|\.\d)")
# Not a phone number: thousands in groups, which begin with one or two digits or are round, and rows of years.
QUANTITY = re.compile(r"\d\d?([ .])\d{3}(?:\1\d{3})+|\d{3}([ .])\d{3}(?:\2\d{3})*(?<=00)|(?:1[5-9]|20)\d\d(?:[ .-](?:1[5-9]|20)\d\d)+")
# A country code, which ends at a separator or as the numbering plan says.
COUNTRY = re.compile(r"\+(?:\d{1,3}(?!\d)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|")
SECRET = re.compile(r"((?:token|secret|passw(?:or)?d|api[_-]?key)\s*[=:]\s*[\"']?)([\w+/=.-]{8,})", re.IGNORECASE)
NAME = r"(?:[DO]['’])?[^\W\d_a-zß-öø-ÿа-яё]\w+(?:-[^\W\d_a-zß-öø-ÿа-яё]\w+)*"
# A title, with the gender that it tells, and the one or two names after it.
TITLE = re.compile(r"\b(?:(Mr|Herrn?|Señor|Monsieur|г-н)|(?:Mrs|Ms|Miss|Frau|Señora|Madame|г-жа))\.? (?:(?:Dr|Prof)\. ?)*"
                   rf"({NAME})(?: (?:[^\W\d_a-z]\. ?)?({NAME}))?")
# A capitalised word before another one, with or without an initial between them.
PAIR = re.compile(rf"\b({NAME})(?= (?:[^\W\d_a-z]\. ?)?({NAME}))")
MENTION = re.compile(rf"\b{NAME}")
BEFORE = re.compile(r"(\w+)\.? \Z")
TITLES = set("Mr Mrs Ms Miss Herr Herrn Frau Señor Señora Monsieur Madame Dr Prof".split())
# Surnames that are also months or days; without a title or given name before them, they are taken for those.
CALENDAR = set("January February March April May June July August September October November December Monday Tuesday Wednesday Thursday "
               "Friday Saturday Sunday Januar Februar März Mai Juni Juli Oktober Dezember Montag Dienstag Mittwoch Donnerstag Freitag "
               "Samstag Sonntag".split())
HAN = re.compile("[\u4e00-\u9fff]+")
# Common given names that are hardly ever words or places.
KNOWN = {name: gender for gender, names in {
    "male": "Adam Alexander Alfred Andreas Andrew Anthony Antonio Antoine Bernard Bernd Brian Carlos Charles Christian Christopher Claude "
            "Daniel David Diego Dieter Dmitri Donald Edward Emil Eric Erik Felix Fernando Francisco François Friedrich Fritz Gary George "
            "Gerhard Günter Hans Heinrich Heinz Helmut Henri Henry Igor Ivan Jacques James Jason Javier Jean Jeffrey Johann John Jonas "
            "Jonathan Jorge Joseph José Joshua Juan Jürgen Karl Kenneth Kevin Klaus Laurent Louis Luis Lukas Manuel Marcel Martin Matthew "
            "Matthias Michael Michel Miguel Nicolas Olivier Oscar Otto Pablo Patrick Paul Pedro Peter Philippe Pierre Rafael Ralph Raymond "
            "Richard Robert Roger Ronald Sebastian Sergei Stefan Stephen Steven Thomas Timothy Tobias Tom Uwe Vladimir Walter Werner William "
            "Wolfgang Александр Алексей Андрей Антон Борис Виктор Владимир Дмитрий Иван Игорь Михаил Николай Олег Павел Пётр Сергей Юрий",
    "female": "Alice Amanda Andrea Angela Anna Anne Barbara Béatrice Brigitte Carmen Caroline Catherine Céline Charlotte Christine Claudia "
              "Cristina Deborah Diana Donna Dorothy Elena Elisabeth Elizabeth Emily Emma Françoise Gisela Hannah Heike Helen Helga Ingrid "
              "Isabel Isabelle Jane Jennifer Jessica Julia Julie Karen Katharina Kimberly Laura Linda Lisa Lucía Margaret Maria María Marie "
              "Marta Martha Mary Melissa Michelle Monika Monique Nancy Nathalie Nicole Nina Olga Patricia Petra Pilar Rachel Rebecca Renate "
              "Sabine Sandra Sarah Sharon Sophie Stephanie Susan Susanne Sylvie Teresa Ursula Valérie Анастасия Анна Елена Екатерина Ирина "
              "Мария Наталья Ольга Светлана Татьяна Юлия",
}.items() for name in names.split()}

GIVEN = {
    ("male", "latin"): "Adam Bruno Carl David Erik Felix Gustav Henry Ivan Jonas Karim Leo Martin Nils Oscar Paul Robin Simon Tomas Victor".split(),
    ("female", "latin"): "Anna Berta Clara Diana Elena Fiona Greta Helen Irene Julia Karin Laura Maria Nina Olga Petra Rosa Sofia Tanja Vera".split(),
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Захар Иван Кирилл Лев".split(),
    ("female", "cyrillic"): "Алина Вера Галина Дарья Елена Жанна Зоя Ирина Ксения Лидия".split(),
    ("male", "han"): "伟 强 磊 军 勇 涛 杰 鹏 浩 刚".split(),
    ("female", "han"): "芳 娜 敏 静 丽 艳 娟 霞 婷 雪".split(),
}
SURNAME = {
    "latin": ("Ander Berg Carl Dal Eng Fors Gran Hall Jung Kell Lind Mar Nord Oster Palm Quist Rosen Sand Thor West".split(),
              "berg by dal feld gren holm land mann stad stein ton wald".split()),
    "cyrillic": ("Бел Вол Гор Дым Зим Кар Лес Мор Нов Пол".split(), "ов ин ев ский".split()),
    "han": ("王 李 张 刘 陈 杨 黄 赵 吴 周 徐 孙".split(), "文 宁 安 华 明 平 云 林 晨 乐 思 佳".split()),
}
CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX = ("0123456789abcdef",)
KINDS = ("email", "phone", "address", "card", "secret", "name", "account")
ROUNDS = 6
# Candidates of one length before a secret or mailbox gets longer ones.
SAME_LENGTH = 1000


def encipher(key: bytes, tag: str, text: str, classes: tuple[str, ...] = CLASSES) -> str:
    """A one-to-one keyed map of texts of one format; characters outside the classes stay.

    Each round shifts one half of the characters by a hash of the other half,
    which can be undone, so no two texts share a result.
    """
    sets = [next((c for c in classes if ch in c), ch) for ch in text]
    moving = [i for i, s in enumerate(sets) if len(s) > 1]
    value = {i: sets[i].index(text[i]) for i in moving}
    halves = moving[:len(moving) // 2], moving[len(moving) // 2:]
    for step in range(ROUNDS):
        fixed, changed = halves[step % 2], halves[1 - step % 2]
        seed = f"{tag}|{step}|{len(text)}|{','.join(str(value[i]) for i in fixed)}".encode()
        for at, i in enumerate(changed):
            if at % 32 == 0:
                digest = blake2b(seed + at.to_bytes(4), key=key).digest()
            value[i] = (value[i] + int.from_bytes(digest[at % 32 * 2:at % 32 * 2 + 2])) % len(sets[i])
    return "".join(sets[i][value[i]] if i in value else ch for i, ch in enumerate(text))


def checksum(digits: str) -> int:
    """The Luhn sum of a number's digits, modulo 10."""
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10


def account_remainder(account: str) -> int:
    """The remainder by which an IBAN's check digits are right: 1."""
    plain = account.replace(" ", "")
    return int("".join(str(int(ch, 36)) for ch in plain[4:] + plain[:4])) % 97


class Surrogates:
    """The surrogates of one document."""

    def __init__(self, key: bytes):
        self.key = key
        self.given: dict[tuple[str, str], str] = {}
        self.taken: set[str] = set()
        self.originals: set[str] = set()
        self.counts = dict.fromkeys(KINDS, 0)
        self.names: dict[str, str] = {}
        self.drawn: Counter[tuple[str, ...]] = Counter()

    def replace(self, kind: str, original: str, make) -> str:
        """The surrogate of `original`: the first of its candidates make(original, 0), make(original, 1), ... not in use."""
        if kind in self.counts and kind != "name":
            self.counts[kind] += 1
        if (kind, original) not in self.given:
            new = next(new for n in count() if (new := make(original, n)) not in self.taken and new not in self.originals)
            self.given[kind, original] = new
            self.taken.add(new)
        return self.given[kind, original]

    def email(self, m: re.Match) -> str:
        return self.replace("email", m[0], lambda t, n: encipher(
            self.key, f"email{n or ''}", "a" * (n // SAME_LENGTH) + t[:-len(m[3])]) + m[3])

    def secret(self, m: re.Match) -> str:
        classes = HEX if re.fullmatch("[0-9a-f]+", m[2]) else CLASSES
        return m[1] + self.replace("secret", m[2], lambda t, n: encipher(
            self.key, f"secret{n or ''}", t + "a" * (n // SAME_LENGTH), classes))

    def number(self, m: re.Match) -> str:
        """The country codes of phone numbers and accounts stay, and so do numbers that only look like personal data."""
        if m["book"] or m["phone"] and QUANTITY.fullmatch(m[0]):
            return m[0]
        if m["account"]:
            return self.replace("account", m[0], self.make_account) if account_remainder(m[0]) == 1 else m[0]
        if m["address"]:
            return self.replace("address", m[0], self.make_address) if max(map(int, m[0].split("."))) < 256 else m[0]
        if m["card"]:
            return self.replace("card", m[0], self.make_card) if checksum(re.sub(r"\D", "", m[0])) == 0 else m[0]
        head = COUNTRY.match(m[0]).end()
        return self.replace("phone", m[0], lambda t, n: t[:head] + encipher(self.key, f"phone{n or ''}", t[head:]))

    def make_address(self, text: str, n: int) -> str:
        packed = "".join(f"{int(part):02x}" for part in text.split("."))
        packed = encipher(self.key, f"address{n or ''}", packed, HEX)
        return ".".join(str(int(packed[i:i + 2], 16)) for i in range(0, 8, 2))

    def make_account(self, text: str, n: int) -> str:
        """Another account of the same country and format, with right check digits."""
        body = encipher(self.key, f"account{n or ''}", text[4:])
        return f"{text[:2]}{98 - account_remainder(text[:2] + '00' + body):02d}{body}"

    def make_card(self, text: str, n: int) -> str:
        """The issuer's digit stays, and the check digit is right again."""
        new = text[0] + encipher(self.key, f"card{n or ''}", text[1:-1])
        plain = lambda t: re.sub(r"\D", "", t)
        shift = checksum(plain(text[:-1]) + "0") - checksum(plain(new) + "0")
        return new + str((int(text[-1]) + shift) % 10)

    def meet(self, text: str) -> None:
        """Give the people of a text their names; those with a given name and a surname come first, as they tell which is which."""
        people = [("male" if m[1] else "female", m[2] if m[3] else None, m[3] or m[2]) for m in TITLE.finditer(text)]
        people += [(KNOWN[m[1]], m[1], m[2]) for m in PAIR.finditer(text) if m[1] in KNOWN]
        self.originals |= {name for _, *names in people for name in names if name}
        for gender, given, surname in sorted(people, key=lambda p: p[1] is None):
            script = "cyrillic" if re.match("[а-яё]", surname, re.IGNORECASE) else "han" if HAN.match(surname) else "latin"
            if given and given not in self.names:
                names = GIVEN[gender, script]
                self.names[given] = self.draw(f"name-{gender}", given, names, [f"-{name}" for name in names])
            if surname not in self.names:
                heads, tails = SURNAME[script]
                self.names[surname] = self.draw("name", surname, [head + tail for head in heads for tail in tails], tails)

    def mention(self, m: re.Match) -> str:
        """A name as it is, in capitals, or with the s of a genitive."""
        word = m[0]
        if word in CALENDAR and not ((before := BEFORE.search(m.string[max(0, m.start() - 40):m.start()]))
                                     and (before[1] in TITLES or before[1] in self.names)):
            return word
        for form, change in ((word, str), (word.title(), str.upper), (word.removesuffix("s"), "{}s".format)):
            if form in self.names and (change is not str.upper or word.isupper()):
                self.counts["name"] += 1
                return change(self.names[form])
        return "-".join(self.names.get(part, part) for part in word.split("-"))

    def draw(self, kind: str, original: str, names: list[str], further: list[str]) -> str:
        """A surrogate from `names`, all of which are tried from a keyed place on; when they are used up, parts of `further` are added."""
        pool = kind, names[0]
        first = int.from_bytes(blake2b(original.encode(), key=self.key, digest_size=8).digest())
        full = self.drawn[pool] // len(names)

        def make(_: str, n: int) -> str:
            more, name = full + n // len(names), names[(first + n) % len(names)]
            while more:
                more, part = divmod(more - 1, len(further))
                name += further[part]
            return name

        self.drawn[pool] += (kind, original) not in self.given
        return self.replace(kind, original, make)

    def rewrite(self, text: str) -> str:
        steps = [(SECRET, self.secret)] if "=" in text or ":" in text else []
        steps += [(EMAIL, self.email)] if "@" in text else []
        steps += [(NUMBER, self.number)]
        self.originals = {m[0] for pattern, _ in steps for m in pattern.finditer(text)}
        self.meet(text)
        if self.originals:
            for pattern, make in steps:
                text = pattern.sub(lambda m, make=make: m[0] if m[0] in self.taken else make(m), text)
        if self.names:
            text = MENTION.sub(self.mention, text)
            # Chinese has no spaces, so names stand inside longer runs of characters
            inside = sorted((name for name in self.names if len(name) > 1 and HAN.fullmatch(name)), key=len, reverse=True)
            if inside:
                text = re.sub("|".join(inside), self.mention, text)
        return text


def secret_key(spark: SparkSession) -> str:
    """The session's setting `spark.boxpulse.surrogateKey`, or else a random key that is not kept.

    Who knows the key can turn surrogates back, so it belongs in neither code nor
    data. Set it only where several runs must give the same surrogates.
    """
    return spark.conf.get("spark.boxpulse.surrogateKey", None) or secrets.token_hex(32)


def with_surrogates(docs: DataFrame, key: str, name: str = "surrogates") -> DataFrame:
    """`docs` with a struct column `name`: the rewritten text and the number of entities of each kind.

    A null text stays null.
    """
    secret = blake2b(key.encode()).digest()
    counts = [f"n_{kind}" for kind in KINDS]
    arrow = pa.struct([("text", pa.string()), *((c, pa.int32()) for c in counts)])

    def compute(texts: list[bytes]) -> pa.Array:
        out = []
        for text in texts:
            found = Surrogates(secret)
            out.append({"text": found.rewrite(text.decode()), **{f"n_{k}": n for k, n in found.counts.items()}})
        return pa.array(out, arrow)

    return with_text_result(docs, name, f"struct<text: string, {', '.join(f'{c}: int' for c in counts)}>", compute)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with the personal data in `text` replaced; all other columns stay, but for n_chars, which follows the text."""
    done = with_surrogates(docs, key, "__new")
    changed = {"text": F.when(F.col("text").isNotNull(), F.col("__new.text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("__new.text") == F.col("text"), F.col("n_chars")).otherwise(
            F.length("__new.text")).cast(docs.schema["n_chars"].dataType)
    return done.select(*[changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])
