"""License detection by template markup.

A template is the wording of a notice with marked regions, in the manner of published
license templates:

* ``<<beginOptional>> ... <<endOptional>>``: wording that may be missing,
* ``<<var;match=REGEX;max=N>>``: up to N words, each matching REGEX, that may be replaced.

Everything else is mandatory.  All templates compile into one automaton over normalised
words whose states are places in the wording.  A text is accepted where every mandatory
word of a template stands in its order, with nothing in between but its marked regions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import lru_cache
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from caseledger.llm.texts import per_text, words

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Openings of license texts.  They don't tell whether the terms that follow are the license's own.
OPENINGS = frozenset({"mit-grant", "isc-grant", "bsd-grant"})

_BSD_START = (
    "redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: <<var;match=[0-9a-z];max=1>> redistributions of source code must retain the above "
    "copyright notice, this list of conditions and the following disclaimer. <<var;match=[0-9a-z];max=1>> redistributions "
    "in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "<<var;match=[0-9a-z];max=1>> neither the name of <<var;max=15>> nor the names of <<beginOptional>>its <<endOptional>>"
    "contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
)
_BSD_END = (
    "this software is provided by <<var;max=15>> as is and any express or implied warranties, including, but not limited to, "
    "the implied warranties of merchantability and fitness for a particular purpose are disclaimed. in no event shall "
    "<<var;max=15>> be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, "
    "but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption) "
    "however caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or "
    "otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage"
)


def _gnu_header(name: str) -> str:
    """The notice that the GNU licenses ask for at the start of each source file."""
    return (
        f"redistribute it and/or modify it under the terms of the GNU {name} as published by the free software foundation"
        "<<beginOptional>>, either<<endOptional>> version <<var;match=[0-9]+;max=2>> of the license"
        "<<beginOptional>>, or (at your option) any later version<<endOptional>>. <<var;max=8>> distributed in the hope that it "
        "will be useful, but without any warranty; without even the implied warranty of merchantability or fitness for a "
        f"particular purpose. see the GNU {name} for more details. you should have received a copy of the GNU {name} along with"
    )


def _terms(label: str) -> str:
    """The terms of a long license, from its first to its last condition."""
    return files("caseledger.llm").joinpath("license_terms", f"{label}.txt").read_text("utf-8")


# Whole texts and headers of widely used licenses, and short notices, with their optional and replaceable regions.
TEMPLATES = {
    "mit": (
        "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the software), to deal in the software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software, and to permit "
        "persons to whom the software is furnished to do so, subject to the following conditions: the above copyright notice and "
        "this permission notice <<beginOptional>>(including the next paragraph) <<endOptional>>shall be included in all copies or "
        "substantial portions of the software. the software is provided as is, without warranty of any kind, express or implied, "
        "including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. "
        "in no event shall <<var;max=15>> be liable for any claim, damages or other liability, whether in an action of contract, "
        "tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in the software"
    ),
    "isc": (
        "permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
        "the software is provided as is and <<var;max=15>> disclaims all warranties with regard to this software including all "
        "implied warranties of merchantability and fitness. in no event shall <<var;max=15>> be liable for any special, direct, "
        "indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an "
        "action of contract, negligence or other tortious action, arising out of or in connection with the use or performance of "
        "this software"
    ),
    "bsd-2-clause": _BSD_START + _BSD_END,
    "bsd-3-clause": _BSD_START + _BSD_NAMES + _BSD_END,
    **{label: _terms(label) for label in ("apache-2.0", "gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0", "mpl-2.0")},
    "apache-2.0-header": (
        "licensed under the apache license, version 2.0 (the license); you may not use <<var;max=6>> except in compliance with "
        "the license. you may obtain a copy of the license at <<var;match=https?>> www.apache.org/licenses/license-2.0 "
        "<<beginOptional>>html <<endOptional>>unless required by applicable law or agreed to in writing, software distributed "
        "under the license is distributed on an as is basis, without warranties or conditions of any kind, either express or "
        "implied. see the license for the specific language governing permissions and limitations under the license"
    ),
    "gpl-header": _gnu_header("general public license"),
    "lgpl-header": _gnu_header("lesser general public license"),
    "agpl-header": _gnu_header("affero general public license"),
    "mpl-2.0-header": (
        "this source code form is subject to the terms of the mozilla public license, v. 2.0. if a copy of the MPL was not "
        "distributed with this file, you can obtain one at <<var;match=https?>> mozilla.org/MPL/2.0"
    ),
    "gpl-terms-notice": "redistribute it and/or modify it under the terms of the GNU general public license",
    "mit-notice": "<<beginOptional>>released <<endOptional>><<beginOptional>>licensed <<endOptional>>under the MIT license",
    "mit-grant": (
        "permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "<<beginOptional>>and associated documentation files (the software)<<endOptional>>, to deal in the "
        "software without restriction"
    ),
    "apache-2.0-notice": "licensed under the apache license<<beginOptional>>, version<<endOptional>> 2.0",
    "gpl-notice": (
        "licensed under the <<beginOptional>>terms of the <<endOptional>><<beginOptional>>GNU <<endOptional>>"
        "general public license<<beginOptional>>, version<<endOptional>><<var;match=v?[0-9]+;max=2>>"
    ),
    "isc-grant": (
        "permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any "
        "purpose with or without fee is hereby granted"
    ),
    "bsd-grant": (
        "redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    ),
    "mpl-2.0-notice": "subject to the terms of the mozilla public license, v. 2.0",
    "cc-notice": (
        "licensed under <<beginOptional>>a <<endOptional>><<beginOptional>>the <<endOptional>>"
        "creative commons <<var;match=[a-z]+;max=4>> <<var;match=[0-9]+;max=2>> "
        "<<beginOptional>>international <<endOptional>>license"
    ),
    "cc-by-nc": "licensed under CC BY-NC <<var;match=[0-9]+;max=2>>",
    "cc-by-sa": "licensed under CC BY-SA <<var;match=[0-9]+;max=2>>",
    "cc-by": "licensed under CC BY <<var;match=[0-9]+;max=2>>",
}

FIELDS = [
    StructField("n_words", LongType()),
    StructField("places", ArrayType(StructType([StructField("label", StringType()), StructField("word", LongType())]))),
    StructField(
        "accepted",
        ArrayType(
            StructType(
                [StructField("label", StringType()), StructField("start", LongType()), StructField("end", LongType())]
            )
        ),
    ),
    StructField("score", DoubleType()),
]
_MARK = re.compile(r"<<(beginOptional|endOptional|var;[^>]*)>>")


class TokenAutomaton:
    """Places in the wording of all templates, and the words that lead from one to the next."""

    def __init__(self, templates: Mapping[str, str]):
        self.words: list[dict[bytes, int]] = []  # place -> word -> next place
        self.patterns: list[list[tuple[re.Pattern, int]]] = []
        self.skips: list[list[int]] = []  # places reached without a word
        self.accepts: dict[int, str] = {}
        self.required: dict[str, frozenset[bytes]] = {}
        self.starts = {label: self._compile(label, text) for label, text in templates.items()}
        self.first: dict[bytes, list[str]] = {}
        for label, start in self.starts.items():
            for place in self.reach({start}):
                for word in self.words[place]:
                    self.first.setdefault(word, []).append(label)

    def _place(self) -> int:
        self.words.append({})
        self.patterns.append([])
        self.skips.append([])
        return len(self.words) - 1

    def _compile(self, label: str, text: str) -> int:
        start = here = self._place()
        optional: list[int] = []
        required = set()
        for i, part in enumerate(_MARK.split(text)):
            if i % 2 == 0:
                for word in words(part):
                    self.words[here][word] = there = self._place()
                    here = there
                    if not optional:
                        required.add(word)
            elif part == "beginOptional":
                optional.append(here)
            elif part == "endOptional":
                end = self._place()
                self.skips[here].append(end)
                self.skips[optional.pop()].append(end)
                here = end
            else:
                options = dict(x.split("=", 1) for x in part.split(";")[1:])
                pattern, end = re.compile(options.get("match", ".+").encode()), self._place()
                for _ in range(int(options.get("max", 1))):
                    self.skips[here].append(end)
                    there = self._place()
                    self.patterns[here].append((pattern, there))
                    here = there
                self.skips[here].append(end)
                here = end
        self.accepts[here] = label
        self.required[label] = frozenset(required)
        return start

    def reach(self, places: set[int]) -> set[int]:
        todo, seen = list(places), set(places)
        while todo:
            for nxt in self.skips[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return seen

    def accept(self, found: list[bytes], labels: list[str], at: int) -> dict[str, int]:
        """The end of the longest wording of each template that starts at a word."""
        places, ends = self.reach({self.starts[x] for x in labels}), {}
        while places:
            ends |= {self.accepts[p]: at for p in places if p in self.accepts}
            if at == len(found):
                break
            word = found[at]
            nxt = {self.words[p][word] for p in places if word in self.words[p]}
            nxt |= {q for p in places for pattern, q in self.patterns[p] if pattern.fullmatch(word)}
            places, at = self.reach(nxt), at + 1
        return ends


@lru_cache(maxsize=4)
def compiled(templates: tuple[tuple[str, str], ...]) -> TokenAutomaton:
    return TokenAutomaton(dict(templates))


def scan(text: str | None, phrases: list[tuple[list[bytes], str]], automaton: TokenAutomaton) -> tuple:
    found = words(text or "")
    present = set(found)
    places = []
    for phrase, label in phrases:
        if present.issuperset(phrase):
            first, n = phrase[0], len(phrase)
            places += [(label, i) for i, w in enumerate(found) if w == first and found[i : i + n] == phrase]
    possible = {label for label, need in automaton.required.items() if need <= present}
    accepted = []
    if possible:
        for i, word in enumerate(found):
            if word in automaton.first and (labels := [x for x in automaton.first[word] if x in possible]):
                accepted += [(label, i, end) for label, end in automaton.accept(found, labels, i).items()]
    score = 1.0 if any(label not in OPENINGS for label, *_ in accepted) else 0.5 if accepted or places else 0.0
    return (
        len(found),
        [{"label": label, "word": i} for label, i in sorted(places, key=lambda x: (x[1], x[0]))],
        [{"label": label, "start": a, "end": b} for label, a, b in sorted(accepted, key=lambda x: (x[1], x[2], x[0]))],
        score,
    )


def license_notices(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: phrase ``places``, template wordings ``accepted`` and a ``score``.

    ``places`` has every position (in words, from 0) where a phrase stands, with its label;
    ``accepted`` the first word and the end (exclusive) of each accepted template.  The
    score is 1 where a whole license, header or notice is accepted, 0.5 where only a phrase or
    the opening of a license stands, else 0.  Null and empty texts have no words and score 0.
    """
    split = [(words(p), label) for p, label in phrases.items() if words(p)]
    marked = tuple(templates.items())

    def prepare():
        automaton = compiled(marked)
        return lambda texts: [scan(t, split, automaton) for t in texts]

    return per_text(docs, FIELDS, prepare, id_col, text_col)
