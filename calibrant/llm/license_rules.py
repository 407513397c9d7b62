"""Sentence patterns for well-known licenses, and the rules that identify each license from them.

Patterns match normalized sentences: lowercased, with the American spelling of "license" and each run
of non-alphanumeric characters collapsed to one space. For example, "Version 2.0" becomes ``version 2 0``.
"""

from typing import NamedTuple

PERMISSIVE, SHARE_ALIKE, RESTRICTED, RESERVED = CATEGORIES = (
    "permissive",
    "share_alike",
    "restricted",
    "reserved",
)


class LicenseRule(NamedTuple):
    """A license (its SPDX identifier, if it has one) and the ordered sentence patterns that identify it."""

    license: str
    category: str
    sentences: tuple[str, ...]


class LicenseCatalog(NamedTuple):
    """Sentence patterns, rules in precedence order, and anchor stems. Every matching sentence contains an anchor."""

    sentences: dict[str, str]
    rules: tuple[LicenseRule, ...]
    anchors: tuple[str, ...]


GRANT_PATTERN = (
    "(?:(?:licensed|released|distributed|published|available|provided|modify it) under"
    "|subject to|governed by|spdx license identifier|^license)"
    " (?:the terms (?:and conditions )?of )?(?:the |an? )?"
)
ANCHORS = (
    "licen",
    "under",
    "subject",
    "governed",
    "permission",
    "redistribut",
    "reserved",
    "software",
    "later",
)


def _version_pattern(version: str) -> str:
    return f"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?{version}(?: 0)?"


# GNU license families: name pattern and versions.
GNU_FAMILIES = {
    "AGPL": ("affero general public license|agpl", ("3.0",)),
    "LGPL": ("(?:lesser|library) general public license|lgpl", ("3.0", "2.1", "2.0")),
    "GPL": ("general public license|gpl", ("3.0", "2.0")),
}
GNU_NAME_PATTERNS = {
    f"{family}-{version}": f"(?:gnu )?(?:{name}){_version_pattern(version.removesuffix('.0').replace('.', ' '))}"
    for family, (name, versions) in GNU_FAMILIES.items()
    for version in versions
}

# Creative Commons licenses: elements in addition to attribution, and versions.
CC_BY = "(?:cc by|creative commons attribution)"
CC_ELEMENTS = {
    "NC": " (?:nc|non ?commercial)",
    "ND": " (?:nd|no ?deriv[a-z]*)",
    "SA": " (?:sa|share ?alike)",
}
CC_CATEGORIES = {
    **dict.fromkeys(["-NC-ND", "-NC-SA", "-NC", "-ND"], RESTRICTED),
    "-SA": SHARE_ALIKE,
    "": PERMISSIVE,
}
CC_VERSIONS = {"-4.0": " 4 0", "-3.0": " 3 0", "": ""}

# Licenses granted by name in a single sentence. If one name is a prefix of another, the longer comes first.
NAMED_LICENSES = {
    "Apache-2.0": (
        PERMISSIVE,
        f"apache(?: software)?(?: license)?{_version_pattern('2')}",
    ),
    "MIT": (PERMISSIVE, "mit(?: license|$)"),
    "BSD-3-Clause": (PERMISSIVE, "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    "BSD-2-Clause": (PERMISSIVE, "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    "ISC": (PERMISSIVE, "isc(?: license|$)"),
    "BSL-1.0": (PERMISSIVE, "(?:boost software license|bsl 1 0)"),
    "Zlib": (PERMISSIVE, "zlib(?: license|$)"),
    "Unlicense": (PERMISSIVE, "unlicense"),
    "CC0-1.0": (PERMISSIVE, "(?:(?:creative commons )?cc0|creative commons zero)"),
    "MPL-2.0": (SHARE_ALIKE, f"(?:mozilla public license|mpl){_version_pattern('2')}"),
    "EPL-2.0": (SHARE_ALIKE, f"(?:eclipse public license|epl){_version_pattern('2')}"),
    **{
        f"{name}-or-later": (SHARE_ALIKE, f"{pattern} or later")
        for name, pattern in GNU_NAME_PATTERNS.items()
    },
    **{
        f"{name}-only": (SHARE_ALIKE, pattern)
        for name, pattern in GNU_NAME_PATTERNS.items()
    },
    **{
        family: (SHARE_ALIKE, f"(?:gnu )?(?:{name})")
        for family, (name, _) in GNU_FAMILIES.items()
    },
    "GFDL": (SHARE_ALIKE, "(?:gnu free documentation license|gfdl)"),
    **{
        f"CC-BY{variant}{version}": (
            category,
            CC_BY + "".join(map(CC_ELEMENTS.get, variant.split("-")[1:])) + pattern,
        )
        for variant, category in CC_CATEGORIES.items()
        for version, pattern in CC_VERSIONS.items()
    },
}

# Patterns for clauses that do not mention their license by name.
CLAUSES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "copyright notice and this permission notice (?:[a-z]+ ){0,4}shall be included in all copies",
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "boost_notice": "the copyright notices in the software and this entire statement",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "no_warranty": "(?:the|this) software is provided (?:[a-z0-9]+ ){0,10}as is",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "dedication": "this is free and unencumbered software released into the public domain",
    "any_later": "or (?:at your option )?any later version",
    "reserved": "all rights reserved",
}

BSD_OPENING = ("bsd_grant", "bsd_source", "bsd_binary")

CATALOG = LicenseCatalog(
    sentences={
        **{
            f"grants_{name}": GRANT_PATTERN + pattern
            for name, (_, pattern) in NAMED_LICENSES.items()
        },
        **CLAUSES,
    },
    rules=(
        LicenseRule(
            "BSD-4-Clause",
            PERMISSIVE,
            (*BSD_OPENING, "bsd_advertising", "bsd_endorsement"),
        ),
        LicenseRule("BSD-3-Clause", PERMISSIVE, (*BSD_OPENING, "bsd_endorsement")),
        LicenseRule("BSD-2-Clause", PERMISSIVE, BSD_OPENING),
        LicenseRule("MIT", PERMISSIVE, ("mit_grant", "mit_notice")),
        LicenseRule("MIT-0", PERMISSIVE, ("mit_grant", "no_warranty")),
        LicenseRule("BSL-1.0", PERMISSIVE, ("boost_grant", "boost_notice")),
        LicenseRule("ISC", PERMISSIVE, ("isc_grant", "no_warranty")),
        LicenseRule("Zlib", PERMISSIVE, ("zlib_grant", "zlib_origin")),
        LicenseRule("Unlicense", PERMISSIVE, ("dedication",)),
        *[
            LicenseRule(
                f"{name}-or-later", SHARE_ALIKE, (f"grants_{name}-only", "any_later")
            )
            for name in GNU_NAME_PATTERNS
        ],
        *[
            LicenseRule(name, category, (f"grants_{name}",))
            for name, (category, _) in NAMED_LICENSES.items()
        ],
        LicenseRule("All-Rights-Reserved", RESERVED, ("reserved",)),
    ),
    anchors=ANCHORS,
)
