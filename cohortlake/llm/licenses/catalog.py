"""Known licence sentence patterns and the rules that map sentence sequences to licences."""

from collections.abc import Iterator
from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted")


@dataclass(frozen=True)
class Rule:
    """A rule that matches a licence by consecutive sentence identifiers.

    A trailing ``?`` makes an identifier optional. A ``fallback`` rule applies only when no
    non-fallback rule matches the text.
    """

    license: str
    category: str
    sentences: str
    fallback: bool = False


@dataclass(frozen=True)
class Catalog:
    """The keywords, sentence patterns and rules used by a licence scan.

    A sentence is licence-related if it contains one of the ``keywords``. It gets the identifier of
    the first pattern in ``sentences`` that matches its normalised form: lowercased, spelled
    "license", with each non-alphanumeric run replaced by a single space. ``rules`` are applied in
    order, and each consumes the sentences it matches.
    """

    keywords: tuple[str, ...]
    sentences: dict[str, str]
    rules: tuple[Rule, ...]


# Every known sentence contains at least one of these word stems.
_KEYWORDS = (
    *(
        "licen",
        "copyright",
        "reserved",
        "redistribut",
        "permission",
        "warrant",
        "liable",
    ),
    *("acknowledg", "misrepresent", "domain", "commons", "released", "distributed"),
)

# Opening words of sentences from well-known licence texts and notices.
_CLAUSES = {
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice .{0,40}shall be included",
    "IscGrant": "permission to use copy modify and (or )?distribute this software for any purpose "
    "with or without fee is hereby granted provided",
    "ZeroBsdGrant": "permission to use copy modify and (or )?distribute this software for any "
    "purpose with or without fee is hereby granted$",
    "BoostGrant": "permission is hereby granted free of charge to any person or organization",
    "BsdGrant": "redistribution and use in source and binary forms",
    "BsdSource": "redistributions of source code must retain",
    "BsdBinary": "redistributions in binary form must reproduce",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "UnlicenseGrant": "this is free and unencumbered software released into the public domain",
    "ApacheCopy": "you may obtain a copy of the license at",
    "ApacheAsIs": "unless required by applicable law or agreed to in writing",
    "ApacheSee": "see the license for the specific language governing permissions",
    "GnuWarranty": "is distributed in the hope that it will be useful",
    "GnuSee": "see the gnu (lesser |affero )?general public license for more details",
    "GnuCopy": "you should have received a copy of the gnu",
    "AsIs": "software is provided .{0,80}as is",
    "NoLiability": "in no event (shall|will) .{0,80}be (held )?liable",
}

# These sentences often appear alongside a grant, so they are matched last.
_NOTICE_PATTERNS = {
    "PublicDomain": "(is|are|placed|released|dedicated) (in|into|to) the public domain",
    "AllRightsReserved": "all rights reserved",
    "Copyright": r"^copyright (c )?\d{4}",
}

# Licences recognised by their text. Longer variants precede the shorter ones they contain.
_TEXT_RULES = (
    Rule("BSD-4-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdAdvertising"),
    Rule("BSD-3-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdEndorsement"),
    Rule("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary"),
    Rule("MIT-0", "permissive", "MitGrant AsIs"),
    Rule("MIT", "permissive", "MitGrant MitNotice?"),
    Rule("ISC", "permissive", "IscGrant"),
    Rule("0BSD", "permissive", "ZeroBsdGrant"),
    Rule("BSL-1.0", "permissive", "BoostGrant"),
    Rule("Zlib", "permissive", "ZlibGrant ZlibOrigin"),
    Rule("Unlicense", "public_domain", "UnlicenseGrant"),
)
_FALLBACK_RULES = (
    Rule("Public-Domain", "public_domain", "PublicDomain", fallback=True),
    Rule(
        "All-Rights-Reserved",
        "restricted",
        "Copyright? AllRightsReserved",
        fallback=True,
    ),
)

# Phrases that introduce a licence name in a notice, such as "licensed under the".
_LICENSED_UNDER_PATTERN = (
    r"((?<!not )(?<!never )(?<!no longer )(licensed|licenses|released|distributed|available|"
    r"published|provided|modify) (\w+ ){0,4}under|(?<!not )(subject to|governed by)|"
    r"spdx license identifier|^license) (the terms (and conditions )?of )?(the |an? )?"
)

# Creative Commons licence elements, abbreviated and spelled out.
_CC_ELEMENTS = {
    "BY": "(by|attribution)",
    "NC": "(nc|non ?commercial)",
    "ND": "(nd|no ?deriv(s|atives|ative works))",
    "SA": "(sa|share ?alike)",
}
_CC_CATEGORIES = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")

# GNU licence families with their full names and versions.
_GNU_FAMILIES = {
    "AGPL": ("affero general public license", ("3.0",)),
    "LGPL": ("(lesser|library) general public license", ("3.0", "2.1", "2.0")),
    "GPL": ("general public license", ("3.0", "2.0")),
}


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f" ?(version |v ?)?{major}" + ("( 0)?" if minor == "0" else f" {minor}")


def _iter_named_licenses() -> Iterator[tuple[str, str, str]]:
    """Yield the identifier, category and name pattern of each licence a notice can name."""
    yield "MIT", "permissive", "mit"
    yield "ISC", "permissive", "isc"
    yield "Apache-2.0", "permissive", "apache( software)?( license)?" + _version_pattern(
        "2.0"
    )
    yield "BSD-3-Clause", "permissive", "(bsd 3 clause|(3 clause|new|modified|revised) bsd)"
    yield "BSD-2-Clause", "permissive", "(bsd 2 clause|(2 clause|simplified) bsd)"
    yield "MPL-2.0", "copyleft", "(mozilla public license|mpl)" + _version_pattern(
        "2.0"
    )
    yield "EPL-2.0", "copyleft", "(eclipse public license|epl)" + _version_pattern(
        "2.0"
    )
    yield "GFDL", "copyleft", "(gnu free documentation license|gfdl)"
    yield "Unlicense", "public_domain", "unlicense"
    yield "CC0-1.0", "public_domain", "((creative commons )?cc0|creative commons zero)"
    for family, (long_name, versions) in _GNU_FAMILIES.items():
        name_pattern = f"(gnu )?({long_name}|{family.lower()})"
        for version in versions:
            versioned_pattern = f"{name_pattern}( as published by the free software foundation)?( either)?"
            versioned_pattern += _version_pattern(version)
            or_later_pattern = "( of the license)? or (at your option )?(any )?later"
            yield f"{family}-{version}-or-later", "copyleft", versioned_pattern + or_later_pattern
            yield f"{family}-{version}", "copyleft", versioned_pattern
        yield family, "copyleft", name_pattern
    for variant, category in _CC_CATEGORIES.items():
        name_pattern = " ".join(
            ["(cc|creative commons)", *map(_CC_ELEMENTS.get, variant.split("-"))]
        )
        for version in _CC_VERSIONS:
            yield f"CC-{variant}-{version}", category, f"{name_pattern}( license)?{_version_pattern(version)}"
        yield f"CC-{variant}", category, name_pattern


BUILT_IN = Catalog(
    keywords=_KEYWORDS,
    sentences={
        **_CLAUSES,
        **{
            f"Under-{name}": _LICENSED_UNDER_PATTERN + pattern
            for name, _, pattern in _iter_named_licenses()
        },
        **_NOTICE_PATTERNS,
    },
    rules=(
        *_TEXT_RULES,
        *(
            Rule(name, category, f"Under-{name}")
            for name, category, _ in _iter_named_licenses()
        ),
        *_FALLBACK_RULES,
    ),
)
