"""Licence sentence patterns, and the ordered rules that map sequences of matched sentences to licences.

Patterns expect normalised sentences: lower-case words and numbers separated by single spaces, with
"licence" spelled "license". Licences are named by their SPDX identifier where one exists.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

# Prefilter: every recognised sentence contains one of these stems, so texts and sentences without any are skipped.
LEGAL_STEMS = (
    "licen copyright © reserved permission distribut released published available warrant liable endorse "
    "advertising misrepresent domain provided modify governed subject"
).split()

# Key phrases that identify sentences from licence texts and standard headers.
TEXT_SENTENCES = {
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "boost_permission": "permission is hereby granted free of charge to any person or organization obtaining",
    "keep_notice": "copyright notice and this permission notice (.{0,40} )?shall be included in all copies",
    "isc_permission": "permission to use copy modify and (or )?distribute this software .{0,60} granted provided that",
    "bsd_permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "unlicense": "free and unencumbered software released into the public domain",
    "license_copy": "(obtain|received) a copy of the (gnu .{0,30})?license|see the .{0,40}license for",
    "no_warranty": r"(provided|distributed on an) (.{0,60} )?as is\b|without any warranty",
    "no_liability": "in no event (shall|will) .{0,80} be (held )?liable",
}

# Short notices, matched only in sentences that do not name a licence.
NOTICE_SENTENCES = {
    "public_domain": r"(?<!not )\b(is|are|placed|released|dedicated) (in|into|to) the public domain",
    "rights_reserved": "all rights reserved",
    "copyright": r"copyright (c |copyright )?\d{4}",
}

# Phrases that precede the licence name in a grant or a negated grant.
_LICENSED_UNDER_PATTERN = r"(licensed|released|distributed|published|available|provided|modify it|redistributed?)( \w+){0,4}? under"
_GRANT_PHRASE_PATTERN = (
    rf"({_LICENSED_UNDER_PATTERN}|subject to the terms of|governed by)"
)
GRANT_PATTERN = rf"\b({_GRANT_PHRASE_PATTERN}|spdx license identifier|^license)\b"
NEGATED_GRANT_PATTERN = (
    rf"\b(not|never|no longer|cannot|isn t)( \w+){{0,2}} {_GRANT_PHRASE_PATTERN}\b"
)


class NamedLicense(NamedTuple):
    name: str
    category: str
    spelling: str


class LicenseRule(NamedTuple):
    """A rule that matches a ``sequence`` of space-separated sentence ids. A trailing ``?`` marks an id as optional."""

    name: str
    category: str
    sequence: str

    @property
    def pattern(self) -> str:
        """The rule as a regex over ``<id>`` tokens. It also consumes "all rights reserved" notices before a grant."""
        parts = (
            f"(?:<{re.escape(token.rstrip('?'))}>){'?' * token.endswith('?')}"
            for token in self.sequence.split()
        )
        return "(?:<rights_reserved>(?:<copyright>){0,9}){0,9}" + "".join(parts)


def _gnu_licenses(
    family: str, category: str, title_prefix: str, versions: list[str]
) -> list[NamedLicense]:
    name_pattern = rf"(?:gnu )?(?:{title_prefix}general public license(?: {family.lower()})?|{family.lower()})"
    variants = []
    for version in versions:
        version_pattern = version.replace(".0", "(?: 0)?").replace(".", " ")
        only_pattern = rf"{name_pattern}(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?{version_pattern}"
        or_later_pattern = (
            rf"{only_pattern}(?: of the license)? or (?:at your option )?(?:any )?later"
        )
        variants += [
            (f"{family}-{version}-or-later", or_later_pattern),
            (f"{family}-{version}-only", only_pattern),
        ]
    return [
        NamedLicense(name, category, pattern)
        for name, pattern in [*variants, (family, name_pattern)]
    ]


def _creative_commons_licenses(terms: str, category: str) -> list[NamedLicense]:
    term_patterns = {
        "BY": "by|attribution",
        "NC": "nc|non ?commercial",
        "SA": "sa|share ?alike",
        "ND": r"nd|no ?deriv\w+",
    }
    name_pattern = "(?:cc|creative commons) " + " ".join(
        f"(?:{term_patterns[term]})" for term in terms.split("-")
    )
    versions = {"-4.0": " 4 0", "-3.0": " 3 0", "": ""}
    return [
        NamedLicense(f"CC-{terms}{suffix}", category, name_pattern + version_pattern)
        for suffix, version_pattern in versions.items()
    ]


# When two patterns share a prefix, the longer one comes first.
NAMED_LICENSES = [
    *_gnu_licenses("AGPL", "copyleft", "affero ", ["3.0"]),
    *_gnu_licenses(
        "LGPL", "weak_copyleft", "(?:lesser|library) ", ["3.0", "2.1", "2.0"]
    ),
    *_gnu_licenses("GPL", "copyleft", "", ["3.0", "2.0"]),
    *_creative_commons_licenses("BY-NC-SA", "restricted"),
    *_creative_commons_licenses("BY-NC-ND", "restricted"),
    *_creative_commons_licenses("BY-NC", "restricted"),
    *_creative_commons_licenses("BY-ND", "restricted"),
    *_creative_commons_licenses("BY-SA", "copyleft"),
    *_creative_commons_licenses("BY", "permissive"),
    NamedLicense("CC0-1.0", "public_domain", "cc0|creative commons zero"),
    NamedLicense(
        "Apache-2.0",
        "permissive",
        "apache (?:software )?(?:license )?(?:version |v ?)?2",
    ),
    NamedLicense(
        "MPL-2.0", "weak_copyleft", "(?:mozilla public license|mpl) (?:version |v ?)?2"
    ),
    NamedLicense(
        "MPL-1.1",
        "weak_copyleft",
        "(?:mozilla public license|mpl) (?:version |v ?)?1 1",
    ),
    NamedLicense(
        "EPL-2.0", "weak_copyleft", "(?:eclipse public license|epl) (?:version |v ?)?2"
    ),
    NamedLicense(
        "EPL-1.0", "weak_copyleft", "(?:eclipse public license|epl) (?:version |v ?)?1"
    ),
    NamedLicense("GFDL", "copyleft", "gnu free documentation license|gfdl"),
    NamedLicense("ODbL-1.0", "copyleft", "open database license|odbl"),
    NamedLicense(
        "BSD-3-Clause", "permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"
    ),
    NamedLicense(
        "BSD-2-Clause", "permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"
    ),
    NamedLicense("0BSD", "permissive", "0bsd|zero clause bsd|bsd zero clause"),
    NamedLicense("BSL-1.0", "permissive", "boost software license|bsl 1 0"),
    NamedLicense("MIT-0", "permissive", "mit 0|mit no attribution"),
    NamedLicense("MIT", "permissive", "mit"),
    NamedLicense("ISC", "permissive", "isc"),
    NamedLicense("Zlib", "permissive", "zlib"),
    NamedLicense("Unlicense", "public_domain", "unlicense"),
]

# Each rule consumes the sentences it matches, so a longer licence must precede any licence it contains.
RULES = [
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_endorsement",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary"),
    LicenseRule(
        "MIT", "permissive", "mit_permission keep_notice no_warranty? no_liability?"
    ),
    LicenseRule("MIT-0", "permissive", "mit_permission no_warranty no_liability?"),
    LicenseRule("BSL-1.0", "permissive", "boost_permission no_warranty?"),
    LicenseRule("ISC", "permissive", "isc_permission no_warranty?"),
    LicenseRule(
        "Zlib", "permissive", "no_warranty? no_liability? zlib_permission zlib_origin"
    ),
    LicenseRule("Unlicense", "public_domain", "unlicense"),
    *(
        LicenseRule(entry.name, entry.category, f"grants:{entry.name}")
        for entry in NAMED_LICENSES
    ),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("Unknown", "unknown", "grants:other"),
    *(
        LicenseRule("Unknown", "unknown", name)
        for name in TEXT_SENTENCES
        if name.endswith("_permission")
    ),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
]
