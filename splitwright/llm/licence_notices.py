"""Usual licence notices by SPDX identifier: short forms, whole texts of short licences, and tags.

Of two licences that begin alike, the longer text decides: a scan reports the notice that explains
most of a passage.
"""

from __future__ import annotations

_BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, "
                "are permitted provided that the following conditions are met")
_BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution.")
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.")
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, "
    "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
    "SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
    "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
    "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE")

_MIT_OPENING = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_MIT_RIGHTS = (
    "the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
    "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
    "the following conditions:")
_MIT_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES "
    "OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.")
_MIT_LIABILITY = (
    "OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
    "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS")

_ISC_OPENING = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_DISCLAIMER = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
    "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
    "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
    "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE")

_GNU = "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"

NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "MIT": ["Released under the MIT License", _MIT_OPENING,
            f"{_MIT_OPENING} (the \"Software\"), to deal in {_MIT_RIGHTS} The above copyright notice and this permission notice shall be "
            f"included in all copies or substantial portions of the Software. {_MIT_WARRANTY} IN NO EVENT SHALL THE AUTHORS {_MIT_LIABILITY} IN THE SOFTWARE"],
    "NCSA": [f"{_MIT_OPENING} (the \"Software\"), to deal with {_MIT_RIGHTS} Redistributions of source code must retain the above copyright notice, "
             "this list of conditions and the following disclaimers. Redistributions in binary form must reproduce the above copyright notice, this "
             "list of conditions and the following disclaimers in the documentation and/or other materials provided with the distribution. Neither "
             "the names of the copyright holders, nor the names of its contributors may be used to endorse or promote products derived from this "
             f"Software without specific prior written permission. {_MIT_WARRANTY} IN NO EVENT SHALL THE CONTRIBUTORS {_MIT_LIABILITY} WITH THE SOFTWARE"],
    "ISC": [f"{_ISC_OPENING}, provided that the above copyright notice and this permission notice appear in all copies. {_ISC_DISCLAIMER}",
            f"{_ISC_OPENING}, provided that the above copyright notice and this permission notice appear in all copies"],
    "0BSD": [f"{_ISC_OPENING}. {_ISC_DISCLAIMER}"],
    "GPL-2.0": ["GNU General Public License, version 2", _GNU.format("General Public License", "2")],
    "GPL-3.0": ["GNU General Public License, version 3", _GNU.format("General Public License", "3")],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", _GNU.format("Lesser General Public License", "2.1")],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", _GNU.format("Lesser General Public License", "3")],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", _GNU.format("Affero General Public License", "3")],
    "CC0-1.0": ["CC0 1.0", "the person who associated a work with this deed has dedicated the work to the public domain"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    # The opening alone doesn't tell the two apart; the one with three clauses is the more usual.
    "BSD-3-Clause": [_BSD_OPENING, f"{_BSD_OPENING}: {_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"],
    "BSD-2-Clause": [f"{_BSD_OPENING}: {_BSD_CONDITIONS} {_BSD_DISCLAIMER}"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
}
for _name, _texts in NOTICES.items():
    if not _name.startswith("LicenseRef"):
        _texts.append(f"SPDX-License-Identifier: {_name}")
