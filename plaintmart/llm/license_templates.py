"""The published text of common licenses and their notices, in the template syntax of ``templates``."""

from __future__ import annotations

from importlib.resources import files
from typing import NamedTuple

# Match kinds: the license's name, its opening text, a notice that applies it, or its terms.
MENTION = "mention"
OPENING = "opening"
NOTICE = "notice"
TERMS = "terms"


class LicenseTemplate(NamedTuple):
    """A text template that detects the license ``label``, with the ``kind`` of match it produces."""

    label: str
    kind: str
    wording: str


# License family names.
_MENTIONS = {
    "gpl": "GNU General Public License",
    "apache": "Apache License",
    "cc-by": "CC BY",
    "mit": "MIT License",
}

_GNU_GRANT = """is free software: you can redistribute it and/or modify it under the terms of the GNU %s as published
    by the Free Software Foundation, [either] version %s [of the License] [or (at your option) any later version]"""

_NOTICES = [
    ("agpl-3.0", _GNU_GRANT % ("Affero General Public License", "3")),
    (
        "agpl-3.0",
        "under [the terms of] the GNU Affero General Public License, version 3[.0]",
    ),
    ("all-rights-reserved", "All rights reserved."),
    (
        "apache-2.0",
        """[Licensed] under [the terms of] the Apache License, [Version] 2.0 [(the "License"); you may not use this
        {work:3} except in compliance with the License. [You may obtain a copy of the License at]]""",
    ),
    ("cc-by-4.0", "under [a] [the] CC BY 4.0"),
    (
        "cc-by-4.0",
        "under [a] [the] Creative Commons Attribution 4.0 [International] [License]",
    ),
    ("cc-by-nc-4.0", "under [a] [the] CC BY-NC 4.0"),
    (
        "cc-by-nc-4.0",
        "under [a] [the] Creative Commons Attribution-NonCommercial 4.0 [International] [License]",
    ),
    ("cc-by-nc-nd-4.0", "under [a] [the] CC BY-NC-ND 4.0"),
    ("cc-by-nc-sa-4.0", "under [a] [the] CC BY-NC-SA 4.0"),
    ("cc-by-nd-4.0", "under [a] [the] CC BY-ND 4.0"),
    ("cc-by-sa-4.0", "under [a] [the] CC BY-SA 4.0"),
    (
        "cc-by-sa-4.0",
        "under [a] [the] Creative Commons Attribution-ShareAlike 4.0 [International] [License]",
    ),
    (
        "cc0-1.0",
        """To the extent possible under law, {holder} has waived all copyright and related or neighboring
        rights to""",
    ),
    ("gpl-2.0", _GNU_GRANT % ("General Public License", "2")),
    ("gpl-2.0", "under [the terms of] the GNU General Public License, version 2[.0]"),
    ("gpl-3.0", _GNU_GRANT % ("General Public License", "3")),
    ("gpl-3.0", "under [the terms of] the GNU General Public License, version 3[.0]"),
    ("lgpl-2.1", _GNU_GRANT % ("Lesser General Public License", "2.1")),
    ("lgpl-3.0", _GNU_GRANT % ("Lesser General Public License", "3")),
    ("mit", "under [the terms of] the MIT License"),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met:
    {bullet:1} Redistributions of source code must retain the above copyright notice, this list of conditions and
    the following disclaimer.
    {bullet:1} Redistributions in binary form must reproduce the above copyright notice, this list of conditions
    and the following disclaimer in the documentation and/or other materials provided with the distribution.
    %s
    THIS SOFTWARE IS PROVIDED BY {holder} "AS IS" AND ANY {express:1} OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
    LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

_NO_ENDORSEMENT = """{bullet:1} %s be used to endorse or promote products derived from this software without specific
    prior written permission."""

# The opening text identifies the intended license, but does not guarantee that its terms follow unmodified.
_GNU_OPENING = """GNU %s License, Version %s. Copyright {years:6} Free Software Foundation, Inc. {address:14}
    Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not
    allowed."""

_OPENINGS = [
    ("agpl-3.0", _GNU_OPENING % ("Affero General Public", "3, 19 November 2007")),
    (
        "apache-2.0",
        """Apache License, Version 2.0, January 2004 {address:8} TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND
        DISTRIBUTION [1.] Definitions. "License" shall mean the terms and conditions for use, reproduction, and
        distribution as defined by Sections 1 through 9 of this document.""",
    ),
    (
        "cc0-1.0",
        """Statement of Purpose. The laws of most jurisdictions throughout the world automatically confer exclusive
        Copyright and Related Rights (defined below) upon the creator and subsequent owner(s)""",
    ),
    ("gfdl-1.2", _GNU_OPENING % ("Free Documentation", "1.2, November 2002")),
    ("gfdl-1.3", _GNU_OPENING % ("Free Documentation", "1.3, 3 November 2008")),
    ("gpl-2.0", _GNU_OPENING % ("General Public", "2, June 1991")),
    ("gpl-3.0", _GNU_OPENING % ("General Public", "3, 29 June 2007")),
    ("lgpl-2.0", _GNU_OPENING % ("Library General Public", "2, June 1991")),
    ("lgpl-2.1", _GNU_OPENING % ("Lesser General Public", "2.1, February 1999")),
    ("lgpl-3.0", _GNU_OPENING % ("Lesser General Public", "3, 29 June 2007")),
]

# License text from the end of the opening to the end of the terms, excluding the "how to apply" appendix.
# List items may be lettered, numbered or unmarked.
_CONTINUATIONS = {
    file.name.removesuffix(".txt"): file.read_text("utf-8")
    for file in (files(__package__) / "license_terms").iterdir()
}

_TERMS = [
    *(
        (label, f"{opening} {_CONTINUATIONS[label]}")
        for label, opening in _OPENINGS
        if label in _CONTINUATIONS
    ),
    ("bsd-2-clause", _BSD % ""),
    (
        "bsd-3-clause",
        _BSD
        % (
            _NO_ENDORSEMENT
            % "Neither the name of {holder} nor the names of its contributors may"
        ),
    ),
    ("bsd-3-clause", _BSD % (_NO_ENDORSEMENT % "The name of {holder} may not")),
    (
        "isc",
        """Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND {holder} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE""",
    ),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of {software} (the
        "Software"), to deal in the Software without restriction, including without limitation the rights to use,
        copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [(including the next paragraph)] shall be included
        in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND [NONINFRINGEMENT]
        [NON-INFRINGEMENT]. [IN NO EVENT SHALL {holder} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY]""",
    ),
]

_LABELS = list(dict(_NOTICES + _OPENINGS + _TERMS))

LICENSE_TEMPLATES = (
    *(LicenseTemplate(label, MENTION, wording) for label, wording in _MENTIONS.items()),
    *(LicenseTemplate(label, OPENING, wording) for label, wording in _OPENINGS),
    *(LicenseTemplate(label, NOTICE, wording) for label, wording in _NOTICES),
    *(LicenseTemplate(label, TERMS, wording) for label, wording in _TERMS),
    *(
        LicenseTemplate(label, NOTICE, f"SPDX-License-Identifier: {label}")
        for label in _LABELS
    ),
)
