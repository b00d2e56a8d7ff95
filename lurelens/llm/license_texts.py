"""Wordings by which common licenses are recognised: one-line notices, standard
file headers, the titles of long licenses and the full texts of short ones."""

from __future__ import annotations

_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted%s. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS
IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
# The part of the header that names the license; the disclaimer after it is the same for all.
_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU %s as published by the
Free Software Foundation, either version %s of the License, or (at your option) any later version."""

_GNU_LICENSES = (
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
)

# Family, license and wording.  Of one family, a notice that is there in part is
# left out when another, of which more is there, has the same words.
NOTICES = (
    ("MIT", "MIT", "Released under the MIT License"),
    ("MIT", "MIT", "Licensed under the MIT License"),
    ("MIT", "MIT", _MIT),
    ("ISC", "ISC", "Licensed under the ISC License"),
    ("ISC", "ISC", _ISC % ", provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "0BSD", _ISC % ""),
    ("Apache", "Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache", "Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache", "Apache-2.0", _APACHE),
    *(("GNU", name, f"This work is licensed under the GNU {title}, version {version}")
      for name, title, version, _ in _GNU_LICENSES),
    *(("GNU", name, f"GNU {title} Version {version}, {date}") for name, title, version, date in _GNU_LICENSES),
    *(("GNU", name, _GNU % (title, version)) for name, title, version, _ in _GNU_LICENSES),
    ("BSD", "BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD", "BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD", "BSD-3-Clause", f"{_BSD_2} {_BSD_3} {_AS_IS}"),
    ("BSD", "BSD-2-Clause", f"{_BSD_2} {_AS_IS}"),
    ("MPL", "MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0"),
    ("MPL", "MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("MPL", "MPL-2.0", _MPL),
    *(("CC", f"CC-{kind.replace(' ', '-')}-4.0", f"Licensed under CC {kind} 4.0")
      for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
)
