"""Reference data for known licences: short licence texts, digests of long ones, standard headers and notices."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "reserved")


@dataclass(frozen=True)
class License:
    """A licence identified by its SPDX id, with its aliases and text variants."""

    spdx_id: str
    category: str
    names: tuple[str, ...]
    wordings: tuple[str, ...] = ()

    def texts(self) -> Iterator[str]:
        """Yield each text variant with and without a title, followed by the one-line notices."""
        titles = [
            title
            for name in self.names
            for title in (name, f"The {name}", f"The {name} ({self.spdx_id})")
        ]
        for title, body in product(["", *titles], self.wordings):
            yield f"{title}\n{body}"
        for prefix, article, name in product(_NOTICE_OPENINGS, ("", "the"), self.names):
            yield f"{prefix} under {article} {name}"
        yield f"SPDX-License-Identifier: {self.spdx_id}"


# Prefixes of one-line licence notices.
_NOTICE_OPENINGS = (
    "Licensed",
    "Released",
    "Distributed",
    "This work is licensed",
    "This project is licensed",
)

# Published licence texts and standard headers, without copyright lines.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_FAMILY = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_BSD_FAMILY = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
_APACHE_OPENING = _APACHE_HEADER.partition("\n\n")[0]
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)

# Canonical full-text digests of the long licences, computed from the copies that Debian distributes.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
    "CC0-1.0": "2132d310533b586537ad67cc28b2334fc533ec4cf489177ae01f89954523c1de",
    "GFDL-1.2": "14e38fe255b8c3b46e4ef8f98d5e1b93ab1b52177615c0853879e38309be705c",
    "GFDL-1.3": "c956c133b63da8eb5d66d4eadf1d9bc9c7adbdb4faaa4d86fa7deb7864c519c4",
    "GPL-1.0": "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926",
    "GPL-2.0": "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367",
    "GPL-3.0": "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
    "LGPL-2.0": "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    "LGPL-2.1": "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    "LGPL-3.0": "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    "MPL-1.1": "cd0828ca197df301a180b07166d24f5f1589f29b3cdcbb064547da36b3897141",
    "MPL-2.0": "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",
}


def _versioned_names(version: str, *names: str) -> tuple[str, ...]:
    return tuple(
        f"{name} {prefix}{version}"
        for name, prefix in product(names, ("", "v", "version "))
    )


def _gnu_license(short_name: str, name: str, version: str) -> License:
    header = _GNU_HEADER.format(name=name, version=version)
    return License(
        f"{short_name}-{float(version)}",
        "copyleft",
        _versioned_names(version, name, short_name),
        (header,),
    )


def _creative_commons_license(terms: str, name: str, category: str) -> License:
    names = (
        f"CC {terms} 4.0",
        f"CC {terms} 4.0 License",
        f"Creative Commons {name} 4.0 International License",
    )
    return License(
        f"CC-{terms}-4.0", category, (*names, *(f"a {name}" for name in names))
    )


KNOWN_LICENSES = (
    License("CC0-1.0", "public-domain", ("CC0", "CC0 1.0", "CC0 1.0 Universal")),
    License("Unlicense", "public-domain", ("Unlicense",), (_UNLICENSE_OPENING,)),
    License(
        "0BSD",
        "permissive",
        ("BSD Zero Clause License",),
        (_ISC_FAMILY.format(condition=""),),
    ),
    License(
        "ISC",
        "permissive",
        ("ISC License",),
        (_ISC_FAMILY.format(condition=_ISC_CONDITION),),
    ),
    License("MIT", "permissive", ("MIT", "MIT License"), (_MIT,)),
    License(
        "BSD-2-Clause",
        "permissive",
        ("BSD 2-Clause License",),
        (_BSD_FAMILY.format(third_clause=""),),
    ),
    License(
        "BSD-3-Clause",
        "permissive",
        ("BSD 3-Clause License",),
        (_BSD_FAMILY.format(third_clause=_BSD_THIRD_CLAUSE),),
    ),
    License(
        "Apache-2.0",
        "permissive",
        _versioned_names("2.0", "Apache", "Apache License"),
        (_APACHE_HEADER, _APACHE_OPENING),
    ),
    _creative_commons_license("BY", "Attribution", "permissive"),
    _creative_commons_license("BY-SA", "Attribution-ShareAlike", "copyleft"),
    License(
        "MPL-1.1", "copyleft", _versioned_names("1.1", "MPL", "Mozilla Public License")
    ),
    License(
        "MPL-2.0",
        "copyleft",
        _versioned_names("2.0", "MPL", "Mozilla Public License"),
        (_MOZILLA_HEADER,),
    ),
    License(
        "GFDL-1.2",
        "copyleft",
        _versioned_names("1.2", "GFDL", "GNU Free Documentation License"),
    ),
    License(
        "GFDL-1.3",
        "copyleft",
        _versioned_names("1.3", "GFDL", "GNU Free Documentation License"),
    ),
    _gnu_license("LGPL", "GNU Library General Public License", "2"),
    _gnu_license("LGPL", "GNU Lesser General Public License", "2.1"),
    _gnu_license("LGPL", "GNU Lesser General Public License", "3"),
    _gnu_license("GPL", "GNU General Public License", "1"),
    _gnu_license("GPL", "GNU General Public License", "2"),
    _gnu_license("GPL", "GNU General Public License", "3"),
    _gnu_license("AGPL", "GNU Affero General Public License", "3"),
    _creative_commons_license("BY-NC", "Attribution-NonCommercial", "restricted"),
    _creative_commons_license("BY-ND", "Attribution-NoDerivatives", "restricted"),
    _creative_commons_license(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"
    ),
    _creative_commons_license(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"
    ),
    License(
        "LicenseRef-All-Rights-Reserved", "reserved", (), ("All rights reserved.",)
    ),
)
