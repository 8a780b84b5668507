"""Signatures of licences, matched against lower-case words joined by single spaces.

One rule per line: label, keyword, pattern.  The keyword is a plain text that every match contains; the
pattern is tried only where it occurs.  Punctuation is gone before matching, so ``GPL-2.0+`` reads
``gpl 2 0``.  Rules stand from most to least specific, which is also their priority.
"""

IDENTIFIERS = """
mit | identifier mit | spdx license identifier mit
mit-0 | identifier mit 0 | spdx license identifier mit 0
apache-2 | identifier apache | spdx license identifier apache 2 0
apache-1.1 | identifier apache | spdx license identifier apache 1 1
bsd-2 | identifier bsd | spdx license identifier bsd 2 clause
bsd-3 | identifier bsd | spdx license identifier bsd 3 clause
bsd-0 | identifier 0bsd | spdx license identifier 0bsd
isc | identifier isc | spdx license identifier isc
gpl-2 | identifier gpl | spdx license identifier gpl 2 0( only)?
gpl-2+ | identifier gpl | spdx license identifier gpl 2 0 or later
gpl-3 | identifier gpl | spdx license identifier gpl 3 0( only)?
gpl-3+ | identifier gpl | spdx license identifier gpl 3 0 or later
lgpl-2 | identifier lgpl | spdx license identifier lgpl 2 0( only)?
lgpl-2.1 | identifier lgpl | spdx license identifier lgpl 2 1( only)?
lgpl-2.1+ | identifier lgpl | spdx license identifier lgpl 2 1 or later
lgpl-3 | identifier lgpl | spdx license identifier lgpl 3 0( only)?
lgpl-3+ | identifier lgpl | spdx license identifier lgpl 3 0 or later
agpl-3 | identifier agpl | spdx license identifier agpl 3 0( only)?
agpl-3+ | identifier agpl | spdx license identifier agpl 3 0 or later
mpl-1.1 | identifier mpl | spdx license identifier mpl 1 1
mpl-2 | identifier mpl | spdx license identifier mpl 2 0
epl-1 | identifier epl | spdx license identifier epl 1 0
epl-2 | identifier epl | spdx license identifier epl 2 0
cddl-1 | identifier cddl | spdx license identifier cddl 1 [01]
eupl-1.2 | identifier eupl | spdx license identifier eupl 1 2
cc0 | identifier cc0 | spdx license identifier cc0 1 0
cc-by | identifier cc by | spdx license identifier cc by [1-4] [05]
cc-by-sa | identifier cc by sa | spdx license identifier cc by sa [1-4] [05]
cc-by-nc | identifier cc by nc | spdx license identifier cc by nc [1-4] [05]
cc-by-nd | identifier cc by nd | spdx license identifier cc by nd [1-4] [05]
cc-by-nc-sa | identifier cc by nc sa | spdx license identifier cc by nc sa [1-4] [05]
cc-by-nc-nd | identifier cc by nc nd | spdx license identifier cc by nc nd [1-4] [05]
unlicense | identifier unlicense | spdx license identifier unlicense
wtfpl | identifier wtfpl | spdx license identifier wtfpl
zlib | identifier zlib | spdx license identifier zlib
bsl-1 | identifier bsl | spdx license identifier bsl 1 0
artistic-2 | identifier artistic | spdx license identifier artistic 2 0
ofl-1.1 | identifier ofl | spdx license identifier ofl 1 1
postgresql | identifier postgresql | spdx license identifier postgresql
python-2 | identifier python | spdx license identifier python 2 0
ncsa | identifier ncsa | spdx license identifier ncsa
odbl-1 | identifier odbl | spdx license identifier odbl 1 0
unicode | identifier unicode | spdx license identifier unicode( dfs 201[56]| 3 0)
"""

TEXTS = """
mit | hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | the above copyright notice and this permission notice | the above copyright notice and this permission notice shall be included in all copies or substantial portions
isc | permission to use copy modify and | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided
bsd-0 | permission to use copy modify and | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd-4 | advertising materials mentioning | all advertising materials mentioning features or use of this software must display
bsd-3 | endorse or promote products | neither the name of .{1,120}? may be used to endorse or promote products derived from
bsd-3 | endorse or promote products | the names? of .{1,120}? may not be used to endorse or promote products
bsd-2 | redistributions in binary form | redistributions in binary form must reproduce the above copyright notice
bsd-2 | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
apache-2 | licensed under the apache | licensed under the apache license version 2 0 the license you may not use this file except in compliance
apache-2 | unless required by applicable law | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
apache-1.1 | apache software foundation | this product includes software developed by the apache software foundation
gpl-2+ | either version 2 | under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3+ | either version 3 | under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-2+ | gnu general public license version 2 or | under the terms of the gnu general public license version 2 or (at your option )?(any )?later( version)?
gpl-2 | gnu general public license version 2 | under the terms of the gnu general public license version 2( only)?
gpl-2 | version 2 | gnu general public license version 2 june 1991
gpl-3 | version 3 | gnu general public license version 3 29 june 2007
lgpl-2.1+ | version 2 1 of the license | gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
lgpl-2+ | gnu library general public | gnu library general public license as published by the free software foundation either version 2 of the license or at your option any later version
lgpl-3+ | gnu lesser general public | gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
lgpl-2.1 | february 1999 | gnu lesser general public license version 2 1 february 1999
agpl-3+ | gnu affero general public | gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
agpl-3 | 19 november 2007 | gnu affero general public license version 3 19 november 2007
mpl-2 | mozilla public license v 2 0 | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla public license version 1 1 | the contents of this file are subject to the mozilla public license version 1 1
epl-1 | eclipse public license v1 0 | this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
epl-2 | eclipse public license 2 0 | this program and the accompanying materials are made available under the terms of the eclipse public license 2 0
cddl-1 | common development and distribution | subject to the terms of the common development and distribution license
unlicense | free and unencumbered software | this is free and unencumbered software released into the public domain
unlicense | anyone is free to copy | anyone is free to copy modify publish use compile sell or distribute this software
zlib | this software is provided as is | this software is provided as is without any express or implied warranty in no event will the authors be held liable
zlib | must not be misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
bsl-1 | boost software license | boost software license version 1 0 august 17th 2003
wtfpl | what the fuck | do what the fuck you want to public license
cc0 | to the extent possible under law | to the extent possible under law .{1,160}? waive[sd] all (copyright|of their rights|rights)
cc-by | attribution 4 0 international | creative commons attribution 4 0 international( public)? license
cc-by-sa | creative commons attribution | creative commons attribution share ?alike [1-4] [05]( international| unported)?( public)? license
cc-by-nc | creative commons attribution | creative commons attribution non ?commercial [1-4] [05]( international| unported)?( public)? license
cc-by-nd | creative commons attribution | creative commons attribution no ?deriv(ative)?s [1-4] [05]( international| unported)?( public)? license
cc-by-nc-sa | creative commons attribution | creative commons attribution non ?commercial share ?alike [1-4] [05]( international| unported)?( public)? license
cc-by-nc-nd | creative commons attribution | creative commons attribution non ?commercial no ?deriv(ative)?s [1-4] [05]( international| unported)?( public)? license
ofl-1.1 | sil open font | this font software is licensed under the sil open font license version 1 1
artistic-2 | artistic license 2 0 | everyone is permitted to copy and distribute verbatim copies of this license document .{1,200}? artistic license 2 0
postgresql | a written agreement is hereby granted | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
odbl-1 | open database license | this .{1,40}? is made available under the open database license
openssl | openssl toolkit | this product includes software developed by the openssl project for use in the openssl toolkit
php-3 | php license | this source file is subject to version 3 0?1? ?of the php license
ms-pl | microsoft public license | this license governs use of the accompanying software .{0,200}? microsoft public license
elastic-2 | elastic license | licensed under the elastic license 2 0
busl-1.1 | business source license | business source license 1 1
sspl-1 | server side public | server side public license version 1
proprietary | strictly prohibited | unauthorized (copying|use|distribution) of this .{1,80}? is strictly prohibited
proprietary | confidential | (proprietary and confidential|confidential and proprietary)
"""

LINKS = """
mit | opensource org licenses mit | opensource org licenses mit( license)?
apache-2 | apache org licenses | apache org licenses license 2 0
bsd-2 | opensource org licenses bsd | opensource org licenses bsd 2 clause
bsd-3 | opensource org licenses bsd | opensource org licenses bsd 3 clause
isc | opensource org licenses isc | opensource org licenses isc
gpl-2 | gnu org licenses | gnu org licenses (old licenses )?gpl 2 0
gpl-3 | gnu org licenses | gnu org licenses gpl 3 0
gpl | gnu org licenses gpl | gnu org licenses gpl
lgpl-2.1 | gnu org licenses | gnu org licenses (old licenses )?lgpl 2 1
lgpl-3 | gnu org licenses | gnu org licenses lgpl 3 0
agpl-3 | gnu org licenses agpl | gnu org licenses agpl( 3 0)?
fdl-1.3 | gnu org licenses fdl | gnu org licenses fdl( 1 3)?
mpl-2 | mozilla org mpl | mozilla org mpl 2 0
epl-1 | eclipse org legal | eclipse org legal epl v10
epl-2 | eclipse org legal | eclipse org legal epl (v20|2 0)
cc0 | creativecommons org publicdomain | creativecommons org publicdomain zero 1 0
public-domain | creativecommons org publicdomain | creativecommons org publicdomain mark 1 0
cc-by | creativecommons org licenses by | creativecommons org licenses by [1-4] [05]
cc-by-sa | creativecommons org licenses by sa | creativecommons org licenses by sa [1-4] [05]
cc-by-nc | creativecommons org licenses by nc | creativecommons org licenses by nc [1-4] [05]
cc-by-nd | creativecommons org licenses by nd | creativecommons org licenses by nd [1-4] [05]
cc-by-nc-sa | creativecommons org licenses by nc sa | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd | creativecommons org licenses by nc nd | creativecommons org licenses by nc nd [1-4] [05]
unlicense | unlicense org | unlicense org
wtfpl | wtfpl net | wtfpl net
ofl-1.1 | scripts sil org ofl | scripts sil org ofl
odbl-1 | opendatacommons org | opendatacommons org licenses odbl
ogl-uk-3 | nationalarchives gov uk | nationalarchives gov uk doc open government licence version 3
"""

NOTICES = """
mit | mit licen | (released |licen[cs]ed |available |distributed )?under (the )?(terms of the )?mit licen[cs]e
apache-2 | apache | (released |licen[cs]ed |available |distributed )?under (the )?(terms of the )?apache (licen[cs]e )?(version |v )?2( 0)?( licen[cs]e)?
bsd-2 | bsd | under (the )?(terms of the )?(2 clause|simplified|freebsd) bsd licen[cs]e
bsd-3 | bsd | under (the )?(terms of the )?(3 clause|new|modified|revised) bsd licen[cs]e
bsd | bsd | under (the |a )?(terms of the )?bsd (style )?licen[cs]e
gpl-2+ | gpl | under (the )?(terms of the )?gpl ?(version |v )?2( 0)? or later
gpl-3+ | gpl | under (the )?(terms of the )?gpl ?(version |v )?3( 0)? or later
gpl-2 | gpl | under (the )?(terms of the )?gpl ?(version |v )?2( 0)?
gpl-3 | gpl | under (the )?(terms of the )?gpl ?(version |v )?3( 0)?
gpl | gpl | under (the )?(terms of the )?gpl
gpl | general public licen | under (the )?(terms of the )?gnu general public licen[cs]e
lgpl-2.1 | lgpl | under (the )?(terms of the )?lgpl ?(version |v )?2 1
lgpl-3 | lgpl | under (the )?(terms of the )?lgpl ?(version |v )?3( 0)?
lgpl | lgpl | under (the )?(terms of the )?lgpl
lgpl | lesser general public | under (the )?(terms of the )?gnu lesser general public licen[cs]e
agpl-3 | agpl | under (the )?(terms of the )?agpl ?(version |v )?(3( 0)?)?
agpl-3 | affero | under (the )?(terms of the )?(gnu )?affero general public licen[cs]e
mpl-2 | mpl | under (the )?(terms of the )?mpl ?(version |v )?2( 0)?
mpl | mozilla public | under (the )?(terms of the )?mozilla public licen[cs]e
epl | eclipse public | under (the )?(terms of the )?eclipse public licen[cs]e
eupl | european union public | under (the )?(terms of the )?european union public licen[cs]e
isc | isc licen | under (the )?(terms of the )?isc licen[cs]e
zlib | zlib | under (the )?(terms of the )?zlib( libpng)? licen[cs]e
bsl-1 | boost | under (the )?(terms of the )?boost software licen[cs]e
artistic | artistic licen | under (the )?(terms of the )?artistic licen[cs]e
perl | same terms as perl | under the same terms as perl( itself)?
psf | python software foundation | under (the )?(terms of the )?python software foundation licen[cs]e
ofl-1.1 | open font | under (the )?(terms of the )?sil open font licen[cs]e
cc0 | cc0 | (released |dedicated |available )?under cc0
cc-by-nc-sa | cc by nc sa | (under |licen[cs]e )?cc by nc sa( [1-4] [05])?
cc-by-nc-nd | cc by nc nd | (under |licen[cs]e )?cc by nc nd( [1-4] [05])?
cc-by-nc | cc by nc | (under |licen[cs]e )?cc by nc( [1-4] [05])?
cc-by-sa | cc by sa | (under |licen[cs]e )?cc by sa( [1-4] [05])?
cc-by-nd | cc by nd | (under |licen[cs]e )?cc by nd( [1-4] [05])?
cc-by | cc by | (under |licen[cs]e )cc by( [1-4] [05])?
cc-by | cc by | cc by [1-4] [05]
cc-by-nc-sa | creative commons | creative commons (attribution|by) non ?commercial share ?alike
cc-by-nc-nd | creative commons | creative commons (attribution|by) non ?commercial no ?deriv(ative)?s
cc-by-nc | creative commons | creative commons (attribution|by) non ?commercial
cc-by-sa | creative commons | creative commons (attribution|by) share ?alike
cc-by-nd | creative commons | creative commons (attribution|by) no ?deriv(ative)?s
cc-by | creative commons | creative commons attribution
cc | creative commons | creative commons licen[cs]e
public-domain | public domain | (released |dedicated |placed |is )(into |to |in )(the )?public domain
proprietary | all rights reserved | all rights reserved
"""

NAMES = """
mit | mit licen | (the )?mit licen[cs]e
mit | expat licen | expat licen[cs]e
apache-2 | apache | apache licen[cs]e (version |v )?2( 0)?
apache-1.1 | apache | apache (software )?licen[cs]e (version |v )?1 1
apache | apache | apache (software )?licen[cs]e
bsd-2 | bsd | (bsd 2 clause|2 clause bsd|simplified bsd)( licen[cs]e)?
bsd-3 | bsd | (bsd 3 clause|3 clause bsd|new bsd|modified bsd)( licen[cs]e)?
bsd-4 | bsd | (bsd 4 clause|4 clause bsd|original bsd)( licen[cs]e)?
bsd | bsd licen | bsd licen[cs]e
gpl-2+ | gpl | (gnu )?gpl ?(version |v )?2( 0)? or later
gpl-3+ | gpl | (gnu )?gpl ?(version |v )?3( 0)? or later
gpl-2 | gpl | (gnu )?gpl ?(version |v )?2( 0)?
gpl-3 | gpl | (gnu )?gpl ?(version |v )?3( 0)?
gpl-2 | gplv2 | gplv2
gpl-3 | gplv3 | gplv3
gpl | general public licen | gnu general public licen[cs]e
lgpl-2.1 | lgpl | (gnu )?lgpl ?(version |v )?2 1
lgpl-3 | lgpl | (gnu )?lgpl ?(version |v )?3( 0)?
lgpl | lesser general public licen | (gnu )?lesser general public licen[cs]e
agpl-3 | affero general public licen | (gnu )?affero general public licen[cs]e
fdl | free documentation licen | (gnu )?free documentation licen[cs]e
mpl-2 | mozilla public licen | mozilla public licen[cs]e (version |v )?2( 0)?
mpl-1.1 | mozilla public licen | mozilla public licen[cs]e (version |v )?1 1
mpl | mozilla public licen | mozilla public licen[cs]e
epl-2 | eclipse public licen | eclipse public licen[cs]e (version |v )?2( 0)?
epl | eclipse public licen | eclipse public licen[cs]e
cddl-1 | common development and distribution licen | common development and distribution licen[cs]e
cpl-1 | common public licen | common public licen[cs]e
eupl | european union public licen | european union public licen[cs]e
isc | isc licen | isc licen[cs]e
zlib | zlib licen | zlib licen[cs]e
bsl-1 | boost software licen | boost software licen[cs]e
artistic-2 | artistic licen | artistic licen[cs]e (version |v )?2( 0)?
artistic-1 | artistic licen | artistic licen[cs]e
psf | psf licen | psf licen[cs]e
ruby | ruby licen | ruby licen[cs]e
php-3 | php licen | php licen[cs]e
w3c | w3c software | w3c software (notice and )?licen[cs]e
ncsa | university of illinois | university of illinois ncsa open source licen[cs]e
ofl-1.1 | open font licen | (sil )?open font licen[cs]e
odbl-1 | open database licen | open database licen[cs]e
odc-by | open data commons | open data commons attribution licen[cs]e
pddl | open data commons | open data commons public domain dedication
ogl-uk | open government licen | open government licen[cs]e
etalab-2 | etalab | (licence ouverte etalab|etalab open licen[cs]e)
openrail | openrail | (creativeml |bigscience )?openrail( m)?( licen[cs]e)?
llama | community licen | llama [1-9]( [0-9])? community licen[cs]e
gfdl | gfdl | gfdl
unlicense | the unlicense | the unlicense
beerware | beer | beer ?ware licen[cs]e
qpl-1 | q public licen | q public licen[cs]e
osl-3 | open software licen | open software licen[cs]e
afl-3 | academic free licen | academic free licen[cs]e
apsl-2 | apple public source | apple public source licen[cs]e
ibm-pl | ibm public licen | ibm public licen[cs]e
sun-pl | sun public licen | sun public licen[cs]e
ms-pl | microsoft public licen | microsoft public licen[cs]e
ms-rl | microsoft reciprocal | microsoft reciprocal licen[cs]e
mulan-2 | mulan | mulan (psl|permissive software licen[cs]e)
upl-1 | universal permissive licen | universal permissive licen[cs]e
x11 | x11 licen | x11 licen[cs]e
"""

#: Group name, rules, and how much a detection by such a rule proves (0 to 1).  Earlier groups win.
GROUPS = [("identifier", IDENTIFIERS, 1.0), ("text", TEXTS, 0.95), ("link", LINKS, 0.9),
          ("notice", NOTICES, 0.8), ("name", NAMES, 0.6)]
