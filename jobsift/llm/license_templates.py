"""Templates for matching well-known licenses by name, standard notice or full text.

Templates use the markup of the SPDX matching guidelines:

- ``<<beginOptional>> ... <<endOptional>>`` marks optional text. Optional regions can be nested.
- ``<<var;name="holder";match=".{1,12}">>`` marks replaceable text. ``match`` is an alternation such
  as ``software|materials``, or a wildcard over words: ``.{min,max}``, ``.+`` or ``.*``.

All other text is required. Matching ignores case and punctuation.
"""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A template's ``name``, the ``label`` of the license it identifies, and its SPDX ``markup``."""

    name: str
    label: str
    markup: str


# The simplest phrases that identify three licenses. Reports count their occurrences separately.
KEY_PHRASES = (
    LicenseTemplate("mit phrase", "mit", "under the mit license"),
    LicenseTemplate("apache-2 phrase", "apache-2", "apache license version 2"),
    LicenseTemplate("cc-by-nc phrase", "cc-by-nc", "cc by nc"),
)

_LICENSE_VAR = '<<var;name="spelling";match="license|licence">>'
_HOLDER_VAR = '<<var;name="holder";match=".{1,16}">>'
_BULLET_VAR = '<<var;name="bullet";match=".{0,1}">>'
_SOFTWARE_VAR = '<<var;name="work";match="software|materials">>'
_OPTIONAL_COPYRIGHT = (
    '<<beginOptional>>Copyright <<var;name="copyright";match=".{1,30}">><<endOptional>>'
)
_CC_VERSION_VAR = '<<var;name="version";match="1.0|2.0|2.5|3.0|4.0">>'

_MIT = f"""{_OPTIONAL_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and <<beginOptional>>/or<<endOptional>> associated documentation files (the
"{_SOFTWARE_VAR}"), to deal in the {_SOFTWARE_VAR} without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
{_SOFTWARE_VAR}, and to permit persons to whom the {_SOFTWARE_VAR} <<var;name="verb";match="is|are">>
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included
in all copies or substantial portions of the {_SOFTWARE_VAR}. THE {_SOFTWARE_VAR}
<<var;name="verb";match="is|are">> PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND <<var;name="spelling";match="noninfringement|non-infringement">>. IN NO EVENT SHALL
{_HOLDER_VAR} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE {_SOFTWARE_VAR} OR THE USE OR OTHER
DEALINGS IN THE {_SOFTWARE_VAR}."""

_ISC = f"""{_OPTIONAL_COPYRIGHT} Permission to use, copy, modify, and <<beginOptional>>/or<<endOptional>>
distribute this software for any purpose with or without fee is hereby granted, provided that the
above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED
"AS IS" AND {_HOLDER_VAR} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_HOLDER_VAR} BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT
OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = f"""{_OPTIONAL_COPYRIGHT} Redistribution and use in source and binary forms, with or
without modification, are permitted provided that the following conditions are met: {_BULLET_VAR}
Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer. {_BULLET_VAR} Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution."""

_BSD_ENDORSEMENT = f"""{_BULLET_VAR} Neither the name of {_HOLDER_VAR} nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {_HOLDER_VAR} "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_HOLDER_VAR} BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT
OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

_APACHE = f"""{_OPTIONAL_COPYRIGHT} Licensed under the Apache {_LICENSE_VAR},
<<var;name="version";match="Version 2.0|v2.0|2.0">> <<beginOptional>>(the "License"); you may not
use this file except in compliance with the License. You may obtain a copy of the License at
<<var;name="address";match=".{{1,12}}">> Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.<<endOptional>>"""

_MOZILLA = f"""<<beginOptional>>This Source Code Form is subject to the terms of the<<endOptional>>
Mozilla Public {_LICENSE_VAR}, <<var;name="version";match="v. 2.0|v2.0|version 2.0|2.0">>
<<beginOptional>>If a copy of the MPL was not distributed with this file, You can obtain one
at<<endOptional>>"""

_UNLICENSE = """This is free and unencumbered software released into the public domain.
<<beginOptional>>Anyone is free to copy, modify, publish, use, compile, sell, or distribute this
software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means.<<endOptional>>"""

# GNU license label -> (prefix before "General Public License", accepted version spellings).
_GNU_LICENSES = {
    "gpl-2": ("GNU", "version 2|v2"),
    "gpl-3": ("GNU", "version 3|v3"),
    "lgpl-2.1": ("GNU Lesser", "version 2.1|v2.1"),
    "lgpl-3": ("GNU Lesser", "version 3|v3"),
    "agpl-3": ("GNU Affero", "version 3|v3"),
}

# Creative Commons license variants, and the full names of each condition.
_CC_VARIANTS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_CONDITION_NAMES = {
    "by": "Attribution",
    "nc": "NonCommercial|Non-Commercial",
    "nd": "NoDerivatives|NoDerivs|No Derivatives|No Derivative Works",
    "sa": "ShareAlike|Share Alike",
}

# SPDX short identifiers that source files use to declare their license.
_SPDX_IDENTIFIERS = {
    "agpl-3": "AGPL-3.0",
    "apache-2": "Apache-2.0",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "isc": "ISC",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "mit": "MIT",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
}


def _build_gnu_notice(family: str, version: str) -> str:
    return f"""<<beginOptional>><<beginOptional>>is free software: you can redistribute it and/or
    modify it<<endOptional>> under <<beginOptional>>the terms of<<endOptional>> the<<endOptional>>
    {family} General Public {_LICENSE_VAR} <<beginOptional>>as published by the Free Software
    Foundation, <<beginOptional>>either<<endOptional>><<endOptional>>
    <<var;name="version";match="{version}">> <<beginOptional>>of the License
    <<beginOptional>>or (at your option) any later version<<endOptional>><<endOptional>>"""


def _build_creative_commons_notice(conditions: str) -> str:
    condition_vars = (
        f'<<var;name="{c}";match="{c}|{_CC_CONDITION_NAMES[c]}">>'
        for c in conditions.split("-")
    )
    return f"""<<var;name="issuer";match="CC|Creative Commons">> {" ".join(condition_vars)} {_CC_VERSION_VAR}
    <<beginOptional>><<var;name="port";match="International|Unported|Generic">><<endOptional>>
    <<beginOptional>><<beginOptional>>Public<<endOptional>> {_LICENSE_VAR}<<endOptional>>"""


_LICENSE_TEXTS = {
    "bsd-2-clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "bsd-3-clause": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    "isc": _ISC,
    "mit": _MIT,
}

_LICENSE_NOTICES = {
    "all-rights-reserved": f"{_OPTIONAL_COPYRIGHT} All rights reserved.",
    "apache-2": _APACHE,
    "cc0": '<<var;name="name";match="CC0|Creative Commons Zero">> 1.0',
    "mit": f"under <<beginOptional>>the terms of<<endOptional>> the MIT {_LICENSE_VAR}",
    "mpl-2": _MOZILLA,
    "unlicense": _UNLICENSE,
    **{
        label: _build_gnu_notice(*notice_args)
        for label, notice_args in _GNU_LICENSES.items()
    },
    **{
        f"cc-{variant}": _build_creative_commons_notice(variant)
        for variant in _CC_VARIANTS
    },
}

TEMPLATES = (
    *KEY_PHRASES,
    *(
        LicenseTemplate(f"{label} text", label, markup)
        for label, markup in _LICENSE_TEXTS.items()
    ),
    *(
        LicenseTemplate(f"{label} notice", label, markup)
        for label, markup in _LICENSE_NOTICES.items()
    ),
    *(
        LicenseTemplate(
            f"{label} identifier", label, f"SPDX-License-Identifier: {identifier}"
        )
        for label, identifier in _SPDX_IDENTIFIERS.items()
    ),
)
