"""Text templates for common public licenses and the notices that refer to them."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a ``license``, which is given as an SPDX identifier.

    A match must include every word in ``key_words``, which distinguish similar templates.
    """

    license: str
    text: str
    key_words: str = ""


# (SPDX identifier, name used in notices, required keywords)
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("Unlicense", "the Unlicense", "Unlicense"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("Apache-2.0", "Apache-2.0", "Apache 2"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0", "Mozilla 2"),
    ("MPL-2.0", "MPL-2.0", "MPL 2"),
    ("BSD-2-Clause", "BSD 2-Clause", "BSD 2"),
    ("BSD-3-Clause", "BSD 3-Clause", "BSD 3"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
)
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)
_CC_TERMS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
_CC_TERM_NAMES = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
}

_WARRANTY_DISCLAIMER = """The software is provided "as is", without warranty of any kind, express or implied,
including but not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages
or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the software or the use or other dealings in the software."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" basis, without
warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} General Public License as published by the Free Software Foundation, either
version {} of the License, or (at your option) any later version."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""


def _build_notice_templates() -> list[Template]:
    names = list(_LICENSE_NAMES)
    for spdx, variant, version in _GNU_LICENSES:
        full_name = f"the GNU {variant} General Public License, version {version}"
        names.append((spdx, full_name, f"GNU {variant} {version}"))
        names.append((spdx, spdx, spdx.removesuffix(".0")))
    for terms in _CC_TERMS:
        expanded_terms = " ".join(_CC_TERM_NAMES[term] for term in terms.split("-"))
        for version in ("3.0", "4.0"):
            for name in (
                f"CC {terms} {version}",
                f"Creative Commons {expanded_terms} {version}",
            ):
                names.append((f"CC-{terms}-{version}", name, name))
    tags = {spdx: f"SPDX-License-Identifier: {spdx}" for spdx, _, _ in names}
    return [
        *(
            Template(spdx, f"Licensed under {name}", keywords)
            for spdx, name, keywords in names
        ),
        *(Template(spdx, tag, f"SPDX {spdx}") for spdx, tag in tags.items()),
    ]


TEMPLATES = (
    *_build_notice_templates(),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved", "reserved"),
    Template("MIT", _MIT),
    Template("MIT", f"{_MIT} {_WARRANTY_DISCLAIMER}"),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", f"{_BSD} {_NO_ENDORSEMENT}", "endorse"),
    Template("Apache-2.0", _APACHE, "Apache"),
    Template("MPL-2.0", _MOZILLA, "Mozilla"),
    Template("Unlicense", _UNLICENSE, "unencumbered"),
    *(
        Template(spdx, _GNU_HEADER.format(*words), " ".join(words))
        for spdx, *words in _GNU_LICENSES
    ),
)

# Maps words that are interchangeable in a notice to their canonical form.
SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "available": "licensed",
    "v": "version",
    "v2": "2",
    "v3": "3",
    "https": "http",
}
