"""Synthetic training examples for the span model, for use when no annotated data is available.

PII surrogates and hard negatives (non-PII strings that resemble them) are generated from templates and inserted into
ordinary prose. All values are random; none comes from a real person.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from txlake.llm.pii_patterns import Span, passes_luhn
from txlake.llm.pii_segments import (
    TOP_LEVEL_DOMAINS,
    GIVEN_NAMES,
    MONTHS,
    REGION_WORDS,
    STREET_WORDS,
    TITLES,
)
from txlake.llm.semi_crf import Example

# (context cues, value formats) pairs for each PII kind. In a format, # is a digit, ^ an uppercase letter, and
# <name> one of the fields below. "a|b" lists alternatives, and an empty cue generates the value without a prefix.
SURROGATE_TEMPLATES = {
    "email": [
        (
            "|||email: |write to |mailto:",
            "<user>@<word>.<tld>|<user>@<word>#.<word>.<tld>",
        ),
        (
            "|||email: |write to |contact ",
            "<word> at <word> dot <tld>|<word> dot <word> at <word> dot <tld>|<user> [at] <word> [dot] <tld>"
            "|<user>(at)<word>(dot)<tld>|<user>[at]<word>.<tld>|<user> (at) <word>.<tld>|<user> @ <word>.<tld>"
            "|<word> AT <word> DOT <tld>",
        ),
    ],
    "ip": [
        (
            "|||IP |from host ",
            "<byte>.<byte>.<byte>.<byte>|<byte>[.]<byte>[.]<byte>[.]<byte>"
            "|2001:<hex4>:<hex4>:<hex4>:<hex4>:<hex4>:<hex4>:<hex4>",
        )
    ],
    "card": [("|||card |card number: ", "<card>")],
    "phone": [
        (
            "|||tel. |phone: ",
            "+# (###) ###-####|+## ### #######|+## ## #### ####|(###) ###-####|###-###-####",
        ),
        (
            "tel. |phone: |call |call me at |mobile |fax ",
            "0### ######|###.###.####|0# ## ## ## ##|###-####|##########",
        ),
    ],
    "name": [
        (
            "|||by |from |with ",
            "<Given> <Word>|<Given> ^. <Word>|<Given> <Word>-<Word>",
        ),
        (
            "from |from |by |by |with |with |met |ask |told ",
            "<Word> <Word>|<Word> <Word>|<Word> ^. <Word>",
        ),
        ("my name is |from |with |i am ", "<given> <word>"),
        ("<Title>. |<Title> ", "<Word>|<Word> <Word>|<Given> <Word>"),
        (
            "my name is |Name: |Dear |signed by |Patient: ",
            "<Word> <Word>|<Given> <Word>|<Given>",
        ),
    ],
    "address": [
        (
            "||at |lives at |Address: ",
            "## <Word> <Street>|### <Word> <Word> <Street>|#### <Word> <Street>",
        )
    ],
    "national_id": [
        ("||SSN |SSN: ", "###-##-####"),
        ("passport |passport no. |SSN: ", "^########|#########"),
    ],
    "bank_account": [
        (
            "||IBAN |IBAN: |account ",
            "^^## #### #### #### #### ##|^^## ^^^^ #### #### #### ##",
        )
    ],
    "birth_date": [("born |born on |DOB: |date of birth: ", "<date>")],
    "secret": [
        (
            'password=|password: |passwd=|secret=|api_key=|token=|token = "|token: |Bearer ',
            "<hex>|<key>",
        ),
        ("", "AKIA<id>"),
    ],
}
# Oversample names: they have no distinctive format, so their context cues need the most examples.
_KIND_WEIGHTS = [6 if kind == "name" else 1 for kind in SURROGATE_TEMPLATES]
HARD_NEGATIVE_FORMATS = (
    "#|##|###|####|#####|#.#|#.##|##%|$##.##|#,###|#,###,###|##:##|##:##:##|19##|20##|19##-20##|(20##)|pp. ###-###|[#]"
    "|v#.#.#|version #.#.##|#.#.####.###|###.9##.#.##|^^ ^^-^^ #.#|^^^-#.#|<Word>-#.#|<date>|on <date>|Date: <date>"
    "|order ########|ISBN ###-#-##-######-#|<not_card>|# # # #|## ### ## #|##.# ##.# ##.#|#. #. #.|+##|x = ##"
    "|commit <hex>|sha1 <hex>|<hex4>|<word>=<word>|<word>.<tld>|https://<word>.<tld>/<word>/###|at <word>.<tld>|@<word>"
    "|at <word>|the dot <word>|<Word> <Word>|<Word> <Word> <Word>|<Word>. <Word>|<WORD> <WORD>|<WORD>!! <WORD>!!"
    "|<Word>: <Word>|the name of|Dear <word>|<Given> <word>|password <word>|token <word>|<word> <Street>|<long>"
    "|from <Word>|with <Word>|by <Word>|from <Region> <Word>|by <Region> <Word>|with <Region> <Word>"
    "|^#|<word>#|^<Word>|<word><Word>|<Word><Word>|<WORD><word>"
)
FALLBACK_PROSE = (
    "The committee met again after the summer and agreed to publish all of its notes. Nobody objected to that.",
    "Please let us know if the parcel does not arrive by the end of the week, and we will send another one.",
    "It was raining when we reached the station, so we waited inside. The train came late and was nearly empty.",
)


class _SurrogateGenerator:
    def __init__(self, prose: Sequence[str], seed: int):
        self.random = Random(seed)
        self._words = sorted(
            {
                word.lower()
                for line in prose
                for word in re.findall(r"\b[A-Za-z]{3,12}\b", line)
            }
        )

    def _some(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.random.choices(alphabet, k=self.random.randint(min_length, max_length))
        )

    def _card(self, valid: bool) -> str:
        while passes_luhn(digits := self._some(string.digits, 15, 16)) != valid:
            continue
        return self.random.choice(("", " ", "-", ".")).join(
            re.findall(".{1,4}", digits)
        )

    def _field(self, name: str) -> str:
        word_lists = {
            "word": self._words,
            "given": GIVEN_NAMES,
            "title": TITLES,
            "street": STREET_WORDS,
            "month": MONTHS,
        }
        if words := (
            word_lists | {"tld": TOP_LEVEL_DOMAINS, "region": REGION_WORDS}
        ).get(name.lower()):
            word = self.random.choice(words)
            return (
                word.upper()
                if name.isupper()
                else word.title() if name.istitle() else word
            )
        return {
            "#": lambda: self._some(string.digits, 1, 1),
            "^": lambda: self._some(string.ascii_uppercase, 1, 1),
            "byte": lambda: str(self.random.randrange(256)),
            "hex4": lambda: self._some("0123456789abcdef", 3, 4),
            "hex": lambda: self._some("0123456789abcdef", 12, 40),
            "key": lambda: self._some(string.ascii_letters + string.digits, 8, 40),
            "id": lambda: self._some(string.ascii_uppercase + "234567", 16, 16),
            "long": lambda: self._some(string.ascii_uppercase, 18, 26),
            "card": lambda: self._card(valid=True),
            "not_card": lambda: self._card(valid=False),
            "user": lambda: self.fill(
                "<word>|<word>.<word>|<word>.##|<word>##|<given>.<word>|<word>_<word>"
            ),
            "date": lambda: self.fill(
                "19##-0#-1#|1#/0#/19##|1#.0#.20##|1# <Month> 19##|<Month> #, 20##"
            ),
        }[name]()

    def fill(self, formats: str) -> str:
        """Pick one of the pipe-separated formats at random and fill its placeholders with random values."""
        template = self.random.choice(formats.split("|"))
        return re.sub(
            r"<(\w+)>|[#^]", lambda match: self._field(match[1] or match[0]), template
        )


def generate_surrogate_examples(
    prose: Sequence[str] = (), n_examples: int = 4000, seed: int = 0
) -> list[Example]:
    """Generate passages with one or two surrogates or hard negatives inserted into `prose`, which must be PII-free."""
    prose = [*prose, *FALLBACK_PROSE * (1 + len(prose) // 20)]
    generator = _SurrogateGenerator(prose, seed)
    rng, examples = generator.random, []
    for _ in range(n_examples):
        words = rng.choice(prose).split()
        insert_index = rng.randint(0, len(words))
        text = " ".join(words[max(insert_index - 4, 0) : insert_index])
        spans = []
        for _ in range(rng.choice((1, 1, 1, 2))):
            text += " " * bool(text)
            if rng.random() < 0.5:
                text += generator.fill(HARD_NEGATIVE_FORMATS)
            else:
                (kind,) = rng.choices(list(SURROGATE_TEMPLATES), _KIND_WEIGHTS)
                cue, value = map(generator.fill, rng.choice(SURROGATE_TEMPLATES[kind]))
                spans.append(Span(kind, len(text + cue), len(text + cue + value)))
                text += cue + value + '"' * cue.endswith('"')
            text += rng.choice(("", "", "", ".", ","))
        examples.append(
            (" ".join([text, *words[insert_index : insert_index + 4]]), spans)
        )
    return examples
