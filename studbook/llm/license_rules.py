"""Sentence patterns for the licence scanner, and the rules that map sentence sequences to licences.

Sentence patterns apply to normalised text: lower case, with single spaces in place of punctuation
and with the ``EQUIVALENT_PHRASES`` applied. Licences are named by SPDX identifier.
"""

from typing import NamedTuple

# Sentences that contain none of these stems are treated as non-legal text and ignored by the rules.
LEGAL_STEMS = [
    "licens",
    "licenc",
    "copyright",
    "warrant",
    "permission",
    "redistribut",
    "rights",
    "liable",
    "public domain",
    "creative commons",
    "acknowledg",
    "misrepresent",
    "released under",
    "distributed under",
    "available under",
    "published under",
    "provided under",
    "gpl",
]

# The versions of the GNU licences, and the variants and versions of the Creative Commons licences.
_GNU = ["GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"]
_CREATIVE_COMMONS = [
    f"CC-{variant}-{version}"
    for variant in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    for version in ("3.0", "4.0")
]


def _spdx_to_prose_pattern(spdx_id: str) -> str:
    """Build a regex for an SPDX identifier in normalised text, with a trailing ``.0`` optional."""
    normalised_id = (
        spdx_id.lower().removesuffix(".0").replace("-", " ").replace(".", " ")
    )
    return normalised_id + r"(?: 0)?(?! [1-9]\b)"


# Licences that can be granted in a single sentence, mapped to a regex for their common names.
_LICENSE_NAME_PATTERNS = {
    "Apache-2.0": "apache(?: software)?(?: license)? 2",
    "MIT": "(?:mit|expat)(?! 0)",
    "MIT-0": "mit 0",
    "ISC": "isc",
    "BSD-2-Clause": "bsd 2 clause|2 clause bsd|simplified bsd",
    "BSD-3-Clause": "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    "MPL-2.0": "(?:mozilla public license|mpl) 2",
    "EPL-2.0": "(?:eclipse public license|epl) 2",
    "BSL-1.0": "(?:boost software license|bsl) 1 0",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "CC0-1.0": "cc0|creative commons zero",
    **{
        spdx_id: _spdx_to_prose_pattern(spdx_id) for spdx_id in _GNU + _CREATIVE_COMMONS
    },
}

_ANY_LICENSE_PATTERN = rf"(?:{'|'.join(_LICENSE_NAME_PATTERNS.values())})\b"
_NEGATION_PATTERN = "(?:not|never|no longer|isn t|aren t)(?: be)?"
_NAME_SUFFIX_PATTERN = (
    r"(?:0|licenses?|only|or later|with .{1,30}? (?:exception(?: \d)?|note))"
)

# Titles of full licence texts.
_TITLE_PATTERNS = {
    "Apache-2.0": "apache license 2 0 january 2004",
    "GPL-2.0-only": "gpl 2 june 1991",
    "GPL-3.0-only": "gpl 3 29 june 2007",
    "LGPL-2.0-only": "lgpl 2 june 1991",
    "LGPL-2.1-only": "lgpl 2 1 february 1999",
    "LGPL-3.0-only": "lgpl 3 29 june 2007",
    "AGPL-3.0-only": "agpl 3 19 november 2007",
}

# Rewrites that convert meaningful punctuation to words before all punctuation is stripped.
LICENSE_TAG_REWRITES = {
    r"spdx-license-identifier:[ (]*[\w.+-]+": "$0 license",
    r"""\blicen[cs]e["']? ?[:=]""": "$0 licensed under ",
    r"(?<=\d)\+": " or later ",
}

# Equivalent spellings, mapped to the canonical form that the patterns below use.
EQUIVALENT_PHRASES = {
    r"\blicenc": "licens",
    r"\b([al]?gpl)v?(?=\d)": "$1 ",
    r"\b(?:version|ver|v) ?(?=\d)": "",
    r"\b(?:gnu )?(?:(?:lesser|library) general public license|lgpl)\b": "lgpl",
    r"\b(?:gnu )?(?:affero general public license|agpl)\b": "agpl",
    r"\b(?:gnu )?(?:general public license|gpl)\b": "gpl",
    r" as published by the free software foundation(?: either)?": "",
    r"\bcreative commons attribution\b": "cc by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(?:ative)?s\b": "nd",
    r"\b(?:(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"|spdx license identifier)(?: the terms of)?(?: (?:either|both)(?: of)?)?"
    r"(?: (?:the|an|a)\b)?": "licensed under",
    # Expand a list such as "MIT, ISC or Apache-2.0" into one grant per licence, unless negated.
    rf"((?:licensed (?<!{_NEGATION_PATTERN} licensed )under |\G(?!^))"
    rf"{_ANY_LICENSE_PATTERN}(?: {_NAME_SUFFIX_PATTERN}){{0,5}} )"
    rf"(?:(?:or|and|at your option|under|the) ){{0,5}}(?={_ANY_LICENSE_PATTERN})": "$1licensed under ",
}

# Sentence IDs, mapped to the regex that matches each sentence.
SENTENCE_PATTERNS = {
    **{
        f"grant:{name}": f"licensed under (?:{pattern})"
        for name, pattern in _LICENSE_NAME_PATTERNS.items()
    },
    "grant:other": rf"licensed under (?!{_ANY_LICENSE_PATTERN}|(?:this|that|same|following|https?)\b)"
    r"(?:(?:\w+ ){1,5}license|[al]?gpl|bsd|cc by)",
    **{f"title:{name}": pattern for name, pattern in _TITLE_PATTERNS.items()},
    "or_later": "or (?:at your option )?(?:any later version|later)",
    "copyright": r"copyright (?:c )?\d{4}",
    "all_rights": "all rights reserved",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice .{0,40}shall be included",
    "as_is": "the software is provided as is without warranty of any kind",
    "no_liability": "in no event (?:shall|will) .{0,80}liable",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any "
    "purpose with or without fee is hereby granted",
    "isc_notice": "provided that the above copyright notice and this permission notice appear",
    "bsd_grant": "redistribution and use in source and binary forms .{0,40}are permitted",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "bsd_as_is": "is provided by .{0,80}as is and any express(?:ed)? or implied warranties",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked",
    "apache_copy": "you may obtain a copy of the license",
    "apache_as_is": "distributed on an as is basis",
    "apache_see": "see the license for the specific language",
    "gnu_as_is": "is distributed in the hope that it will be useful",
    "gnu_see": "see the [al]?gpl for more details",
    "gnu_copy": "you should have received a copy of the [al]?gpl",
    "mpl_terms": "is subject to the terms of the mozilla public license 2",
    "unencumbered": "free and unencumbered software",
    "public_domain": "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "denial": f"{_NEGATION_PATTERN}(?= licensed under)",
}


class LicenseRule(NamedTuple):
    """A licence and the sequence of consecutive sentence IDs that identifies it.

    In ``sentences``, ``unknown`` matches an unrecognised legal sentence, ``*`` is a wildcard for
    the rest of an ID, and a trailing ``?`` makes a sentence optional. A rule without a licence only
    consumes its sentences, so that later rules cannot match them.
    """

    license: str | None
    sentences: str


# Rules are applied in this order, and each consumes the sentences that it matches.
RULES = [
    LicenseRule(None, "denial grant:*"),
    LicenseRule(
        "BSD-4-Clause",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule("BSD-3-Clause", "bsd_grant bsd_source bsd_binary bsd_endorsement"),
    LicenseRule("BSD-2-Clause", "bsd_grant bsd_source bsd_binary bsd_as_is"),
    LicenseRule("MIT", "mit_grant mit_notice as_is"),
    LicenseRule("LicenseRef-MIT-Modified", "mit_grant mit_notice unknown as_is"),
    LicenseRule("MIT", "mit_grant mit_notice"),
    LicenseRule("MIT-0", "mit_grant as_is"),
    LicenseRule("ISC", "isc_grant isc_notice"),
    LicenseRule("0BSD", "isc_grant"),
    LicenseRule("Zlib", "zlib_grant zlib_origin unknown? zlib_altered"),
    LicenseRule("MPL-2.0", "mpl_terms"),
    LicenseRule("Unlicense", "unencumbered public_domain"),
    LicenseRule("LicenseRef-Public-Domain", "public_domain"),
    *(LicenseRule(f"{name}-or-later", f"grant:{name} or_later") for name in _GNU),
    *(
        LicenseRule(name + "-only" * (name in _GNU), f"grant:{name}")
        for name in _LICENSE_NAME_PATTERNS
    ),
    *(LicenseRule(name, f"title:{name}") for name in _TITLE_PATTERNS),
    LicenseRule("LicenseRef-Unknown", "grant:other"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "all_rights"),
]
