"""Public licence texts and their usual notices, by SPDX identifier.

Short licences are here in full.  Long ones have the notice that they ask authors to
put on their files, and the opening of the licence itself, which tells copies of it.
``NONE`` marks notices that grant nothing.
"""

from __future__ import annotations

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND
THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the
License."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for
any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including
commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this
software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product,
an acknowledgment in the product documentation would be appreciated but is not required. 2. Altered source versions must be plainly
marked as such, and must not be misrepresented as being the original software. 3. This notice may not be removed or altered from any
source distribution."""


def _gnu(name: str, version: str) -> str:
    """The notice that GNU licences ask for on every file."""
    return f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This program is
distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""


def _gnu_opening(name: str, version: str, day: str, year: str) -> str:
    return f"""GNU {name} Version {version}, {day} {year} Copyright (C) {year} Free Software Foundation, Inc. Everyone is permitted to copy
and distribute verbatim copies of this license document, but changing it is not allowed."""


_GNU = {
    "GPL-2.0": ("General Public License", "2", "June", "1991"),
    "GPL-3.0": ("General Public License", "3", "29 June", "2007"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February", "1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June", "2007"),
    "AGPL-3.0": ("Affero General Public License", "3", "19 November", "2007"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_NAMES = {"MIT": "MIT License", "ISC": "ISC License", "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License",
          "Apache-2.0": "Apache License 2.0", "MPL-2.0": "Mozilla Public License 2.0", "Unlicense": "Unlicense License", "Zlib": "zlib License"}

#: Texts to look for, several per licence.
LICENSE_TEXTS: dict[str, list[str]] = {
    "MIT": [_MIT],
    "BSD-2-Clause": [f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"],
    "BSD-3-Clause": [f"{_BSD_CONDITIONS} {_BSD_NAMES} {_BSD_DISCLAIMER}", "Use of this source code is governed by a BSD-style license"],
    "ISC": [_ISC],
    "Apache-2.0": [_APACHE, "Licensed under the Apache License, Version 2.0",
                   """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION,
                   AND DISTRIBUTION 1. Definitions."""],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
                distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": [_UNLICENSE],
    "Zlib": [_ZLIB],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "NONE": ["All rights reserved"],
}
for _id, (_name, _version, _day, _year) in _GNU.items():
    LICENSE_TEXTS[_id] = [_gnu(_name, _version), _gnu_opening(_name, _version, _day, _year),
                          f"licensed under the GNU {_name}, version {_version}", f"licensed under the GNU {_name} v{_version}"]
for _id, _name in _CREATIVE_COMMONS.items():
    LICENSE_TEXTS[f"CC-{_id}-4.0"] = [f"licensed under a Creative Commons {_name} 4.0 International License",
                                      f"licensed under the Creative Commons {_name} 4.0 International License", f"Licensed under CC {_id} 4.0"]
for _id, _name in _NAMES.items():
    LICENSE_TEXTS[_id] += [f"{_verb} under the {_name}" for _verb in ("released", "licensed", "distributed")] + [f"under the terms of the {_name}"]
for _id, _texts in LICENSE_TEXTS.items():
    if _id != "NONE":
        _texts.append(f"SPDX-License-Identifier: {_id}")
