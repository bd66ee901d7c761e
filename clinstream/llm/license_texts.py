"""Sentences that tell a license by its own text, where it does not name itself."""

from __future__ import annotations

#: Label, confidence, keyword (one of its words) and sentence of each rule; earlier rules go first.  Punctuation and case
#: do not count, and "...900" stands for up to 900 bytes of any text.
SENTENCES = [tuple(part.strip() for part in line.split("|")) for line in """
zpl          | 0.95 | accompanying    | redistribution and use in source and binary forms ...600 must retain the accompanying copyright notice
openssl      | 0.95 | openssl         | redistribution and use in source and binary forms ...1300 the names openssl toolkit and openssl project must not be used to endorse or promote products derived from this software
apache-1.1   | 0.9  | acknowledgment  | redistribution and use in source and binary forms ...1000 the end user documentation included with the redistribution if any must include the following acknowledgment
bsd-4        | 0.95 | acknowledgement | redistribution and use in source and binary forms ...800 all advertising materials mentioning features or use of this software must display the following acknowledgement ...500 endorse or promote products derived from this software
bsd-4        | 0.9  | acknowledgement | redistribution and use in source and binary forms ...800 all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-2        | 0.95 | materials       | redistribution and use in source and binary forms ...600 materials provided with the distribution this software is provided by
bsd-3        | 0.95 | endorse         | redistribution and use in source and binary forms ...1000 endorse or promote products derived from this software
bsd          | 0.8  | redistribution  | redistribution and use in source and binary forms
ncsa         | 0.95 | deal            | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction
ofl          | 0.95 | font            | permission is hereby granted free of charge to any person obtaining a copy of the font software
ofl          | 0.9  | font            | neither the font software nor any of its individual components in original or modified versions may be sold by itself
boost        | 0.95 | accompanying    | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
boost        | 0.9  | executable      | solely in the form of machine executable object code generated by a source language processor
mit          | 0.95 | obtaining       | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit          | 0.9  | substantial     | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
postgresql   | 0.95 | agreement       | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
hpnd         | 0.9  | permission      | permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee
hpnd         | 0.9  | permission      | permission to use copy modify and distribute this software and its documentation for any purpose
0bsd         | 0.9  | permission      | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is
isc          | 0.95 | permission      | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc          | 0.95 | permission      | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted
w3c          | 0.95 | royalty         | permission to copy modify and distribute this work with or without modification for any purpose and without fee or royalty is hereby granted
zlib         | 0.95 | anyone          | permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely
zlib         | 0.9  | misrepresented  | the origin of this software must not be misrepresented
zlib         | 0.9  | plainly         | altered source versions must be plainly marked as such
unlicense    | 0.95 | unencumbered    | this is free and unencumbered software released into the public domain
unlicense    | 0.95 | compiled        | anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary
wtfpl        | 0.9  | verbatim        | permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed
beerware     | 0.95 | retain          | as long as you retain this notice you can do whatever you want with this stuff
apache-2.0   | 0.95 | irrevocable     | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable
apache-2.0   | 0.9  | recipients      | you must give any other recipients of the work or derivative works a copy of this license
apache-2.0   | 0.9  | prominent       | you must cause any modified files to carry prominent notices stating that you changed the files
apache-2.0   | 0.8  | applicable      | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
agpl         | 0.95 | remotely        | your modified version must prominently offer all users interacting with it remotely through a computer network
gpl-3.0      | 0.9  | designed        | some devices are designed to deny users access to install or run modified versions of the software inside them
gpl-3.0      | 0.9  | patents         | finally every program is threatened constantly by software patents
gpl          | 0.8  | propagate       | to propagate a work means to do anything with it that without permission would make you directly or secondarily liable for infringement
gpl-2.0      | 0.95 | verbatim        | you may copy and distribute verbatim copies of the program s source code as you receive it
gpl-2.0      | 0.9  | patents         | finally any free program is threatened constantly by software patents
lgpl         | 0.95 | verbatim        | you may copy and distribute verbatim copies of the library s complete source code as you receive it
lgpl         | 0.9  | derivative      | a program that contains no derivative of any portion of the library but is designed to work with the library
lgpl         | 0.95 | interface       | any work that makes use of an interface provided by the library but which is not otherwise based on the library
gfdl         | 0.95 | invariant       | the invariant sections are certain secondary sections whose titles are designated as being those of invariant sections
gfdl         | 0.9  | transparent     | a transparent copy of the document means a machine readable copy
mpl          | 0.9  | exhibit         | source code form to which the initial contributor has attached the notice in exhibit a
epl          | 0.9  | recipient       | each contributor hereby grants recipient a non exclusive worldwide royalty free copyright license
cddl         | 0.9  | combination     | the combination of files containing original software with files containing modifications
artistic     | 0.95 | semblance       | the copyright holder maintains some semblance of artistic control over the development of the package
artistic     | 0.9  | permitted       | you are permitted to use the standard version and create and use modified versions for any purpose without restriction
ms-pl        | 0.9  | contribution    | each contributor grants you a non exclusive worldwide royalty free copyright license to reproduce its contribution
psf          | 0.95 | licensee        | psf hereby grants licensee a nonexclusive royalty free world wide license to reproduce analyze test perform and or display publicly
eupl         | 0.95 | sublicensable   | the licensor hereby grants you a worldwide royalty free non exclusive sublicensable licence to do the following
cecill       | 0.9  | licensee        | the licensee is authorized to use the software without any limitation as to its fields of application
openssl      | 0.9  | young           | if this package is used in a product eric young should be given attribution as the author of the parts of the library used
cc0          | 0.95 | affirmer        | affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders
cc-by-nc-sa  | 0.95 | adapted         | by nc sa compatible license means ...6000 share adapted material for noncommercial purposes only
cc-by-sa     | 0.95 | adapted         | by sa compatible license means ...6000 produce reproduce and share adapted material
cc-by-nc-nd  | 0.95 | adapted         | produce and reproduce but not share adapted material for noncommercial purposes only
cc-by-nd     | 0.95 | adapted         | produce and reproduce but not share adapted material
cc-by-nc     | 0.95 | adapted         | produce reproduce and share adapted material for noncommercial purposes only
cc-by        | 0.9  | adapted         | produce reproduce and share adapted material
odbl         | 0.9  | derivative      | any derivative database that you publicly use must be only under the terms of
confidential | 0.9  | unauthorized    | unauthorized copying of this file via any medium is strictly prohibited
reserved     | 0.9  | reproduced      | no part of this book may be reproduced
apache-2.0   | 0.9  | addendum        | you may add your own attribution notices within derivative works that you distribute alongside or as an addendum to the notice text from the work
apache-2.0   | 0.9  | licensable      | such license applies only to those patent claims licensable by such contributor that are necessarily infringed by their contribution
apache-2.0   | 0.9  | indemnity       | you may choose to offer and charge a fee for acceptance of support warranty indemnity or other liability obligations
gpl-2.0      | 0.99 | option          | under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3.0      | 0.99 | option          | under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl          | 0.95 | published       | under the terms of the gnu general public license as published by the free software foundation
gpl          | 0.95 | received        | you should have received a copy of the gnu general public license along with this
lgpl         | 0.95 | published       | under the terms of the gnu lesser general public license as published by the free software foundation
lgpl         | 0.95 | received        | you should have received a copy of the gnu lesser general public license along with this
agpl         | 0.95 | published       | under the terms of the gnu affero general public license as published by the free software foundation
agpl         | 0.95 | received        | you should have received a copy of the gnu affero general public license along with this
gpl          | 0.9  | technological   | no covered work shall be deemed part of an effective technological measure under any applicable law
gpl          | 0.9  | convey          | you may convey verbatim copies of the program s source code as you receive it in any medium
gpl          | 0.9  | convey          | you may convey a covered work in object code form under the terms of sections 4 and 5
gpl          | 0.9  | freedom         | the licenses for most software and other practical works are designed to take away your freedom to share and change the works
gpl          | 0.9  | freedom         | the licenses for most software are designed to take away your freedom to share and change it
gpl          | 0.8  | signed          | you are not required to accept this license since you have not signed it
gpl-2.0      | 0.9  | forming         | you may modify your copy or copies of the program or any portion of it thus forming a work based on the program
gpl-2.0      | 0.9  | automatically   | each time you redistribute the program or any work based on the program the recipient automatically receives a license from the original licensor
lgpl         | 0.9  | forming         | you may modify your copy or copies of the library or any portion of it thus forming a work based on the library
lgpl         | 0.9  | accessors       | if such an object file uses only numerical parameters data structure layouts and accessors
lgpl         | 0.9  | bound           | you may convey a covered work under sections 3 and 4 of this license without being bound by section 3 of the gnu gpl
lgpl         | 0.9  | combining       | a combined work is a work produced by combining or linking an application with the library
classpath    | 0.95 | statically      | linking this library statically or dynamically with other modules is making a combined work based on this library
bison        | 0.95 | skeleton        | as a special exception you may create a larger work that contains part or all of the bison parser skeleton
gfdl         | 0.95 | document        | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
gfdl         | 0.9  | invariant       | with no invariant sections no front cover texts and no back cover texts
gfdl         | 0.9  | passages        | the cover texts are certain short passages of text that are listed as front cover texts or back cover texts
gfdl         | 0.9  | appendix        | a secondary section is a named appendix or a front matter section of the document
mpl          | 0.99 | mozilla         | this source code form is subject to the terms of the mozilla public license v 2 0
mpl          | 0.95 | obtain          | if a copy of the mpl was not distributed with this file you can obtain one at
mpl          | 0.95 | incompatible    | this source code form is incompatible with secondary licenses
mpl          | 0.95 | mozilla         | the contents of this file are subject to the mozilla public license version 1 1
mpl          | 0.8  | governing       | see the license for the specific language governing rights and limitations
cddl         | 0.95 | contents        | the contents of this file are subject to the terms of the common development and distribution license
cddl         | 0.9  | identifies      | you must include a notice in each of your modifications that identifies you as the contributor of the modification
cddl         | 0.9  | executable      | any covered software that you distribute or otherwise make available in executable form must also be made available in source code form
epl          | 0.95 | eclipse         | the accompanying program is provided under the terms of this eclipse public license
cpl          | 0.95 | common          | the accompanying program is provided under the terms of this common public license
ipl          | 0.95 | ibm             | the accompanying program is provided under the terms of this ibm public license
epl          | 0.8  | distributors    | commercial distributors of software may accept certain responsibilities with respect to end users business partners and the like
artistic     | 0.9  | intent          | the intent of this document is to state the conditions under which a package may be copied
artistic     | 0.9  | standard        | you may make and give away verbatim copies of the source form of the standard version of this package without restriction
artistic     | 0.9  | programs        | you may distribute the programs of this package in object code or executable form provided that you do at least one of the following
artistic     | 0.9  | justify         | reasonable copying fee is whatever you can justify on the basis of media cost duplication charges
artistic     | 0.9  | medium          | you may distribute verbatim copies of the source form of the standard version of this package in any medium without restriction
ruby         | 0.9  | duplicate       | you may make and give away verbatim copies of the source form of the software without restriction provided that you duplicate all of the original copyright notices
perl         | 0.9  | perl            | you can redistribute it and or modify it under the same terms as perl itself
ms-pl        | 0.9  | bring           | if you bring a patent claim against any contributor over patents that you claim are infringed by the software
ms-rl        | 0.95 | recipients      | for any file you distribute that contains code from the software in source code or binary format you must provide recipients the source code to that file
psf          | 0.95 | python          | by copying installing or otherwise using python licensee agrees to be bound by the terms and conditions of this license agreement
psf          | 0.9  | summary         | licensee hereby agrees to include in any such work a brief summary of the changes made to python
w3c          | 0.9  | comply          | by obtaining and or copying this work you the licensee agree that you have read understood and will comply with the following terms and conditions
eupl         | 0.95 | placed          | the work is provided under the terms of this licence when the licensor as defined below has placed the following notice
cecill       | 0.9  | discussions     | this agreement is a free software license agreement that is the result of discussions between its authors
cecill       | 0.95 | abiding         | under french law and abiding by the rules of distribution of free software
cecill       | 0.95 | presently       | the fact that you are presently reading this means that you have had knowledge of the cecill
mit          | 0.9  | dealings        | shall not be used in advertising or otherwise to promote the sale use or other dealings in this software without prior written authorization
upl          | 0.95 | collectively    | permission is hereby granted to any person obtaining a copy of this software associated documentation and or data collectively the software
unicode      | 0.95 | unicode         | permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
json         | 0.95 | evil            | the software shall be used for good not evil
blueoak      | 0.95 | infringe        | each contributor licenses you to do everything with this software that would otherwise infringe that contributor s copyright in it
fair         | 0.95 | instrument      | usage of the works is permitted provided that this instrument is retained with the works
tcl          | 0.95 | existing        | the authors hereby grant permission to use copy modify distribute and license this software and its documentation for any purpose provided that existing copyright notices are retained
php          | 0.95 | php             | products derived from this software may not be called php nor may php appear in their name
vim          | 0.95 | unmodified      | there are no restrictions on distributing unmodified copies of vim except that they must include this license text
sleepycat    | 0.95 | accompanied     | redistributions in any form must be accompanied by information on how to obtain complete source code
freetype     | 0.95 | freetype        | compile display copy create derivative works of distribute and sublicense the freetype project
ijg          | 0.95 | jpeg            | this software is based in part on the work of the independent jpeg group
libpng       | 0.9  | png             | the png reference library is supplied as is
lppl         | 0.95 | latex           | this work may be distributed and or modified under the conditions of the latex project public license
lppl         | 0.95 | maintenance     | this work has the lppl maintenance status
apsl         | 0.95 | apple           | that are subject to the apple public source license
mulan        | 0.95 | mulan           | you can use this software according to the terms and conditions of the mulan psl
sspl         | 0.95 | functionality   | if you make the functionality of the program or a modified version available to third parties as a service
busl         | 0.95 | production      | the right to copy modify create derivative works redistribute and make non production use of the licensed work
busl         | 0.95 | anniversary     | or the fourth anniversary of the first publicly available distribution of a specific version of the licensed work
elastic      | 0.95 | hosted          | you may not provide the software to third parties as a hosted or managed service
elastic      | 0.95 | circumvent      | you may not move change disable or circumvent the license key functionality in the software
commons      | 0.95 | limiting        | without limiting other conditions in the license the grant of rights under the license will not include
polyform     | 0.9  | noncommercial   | any noncommercial purpose is a permitted purpose
openrail     | 0.95 | violates        | you agree not to use the model or derivatives of the model in any way that violates any applicable national federal state local or international law
ofl          | 0.95 | explicit        | no modified version of the font software may use the reserved font name s unless explicit written permission is granted
ofl          | 0.95 | bundled         | original or modified versions of the font software may be bundled redistributed and or sold with any software
bitstream    | 0.95 | glyphs          | the font software may be modified altered or added to and in particular the designs of glyphs or characters in the fonts may be modified
unlicense    | 0.95 | recognize       | in jurisdictions that recognize copyright laws the author or authors of this software dedicate any and all copyright interest in the software to the public domain
cc0          | 0.95 | jurisdictions   | the laws of most jurisdictions throughout the world automatically confer exclusive copyright and related rights
cc0          | 0.95 | waived          | to the extent possible under law ...120 has waived all copyright and related or neighboring rights to
cc0          | 0.95 | affirmer        | no trademark or patent rights held by affirmer are waived abandoned surrendered licensed or otherwise affected by this document
public-domain | 0.95 | blessing       | the author disclaims copyright to this source code in place of a legal notice here is a blessing
public-domain | 0.95 | certifier      | the person or persons who have associated work with this document the dedicator or certifier
public-domain | 0.95 | pursuant       | pursuant to title 17 section 105 of the united states code this software is not subject to copyright protection
cc-by-nc-sa  | 0.99 | exercising      | by exercising the licensed rights ...200 creative commons attribution noncommercial sharealike 4 0 international public license
cc-by-nc-nd  | 0.99 | exercising      | by exercising the licensed rights ...200 creative commons attribution noncommercial noderivatives 4 0 international public license
cc-by-nc     | 0.99 | exercising      | by exercising the licensed rights ...200 creative commons attribution noncommercial 4 0 international public license
cc-by-sa     | 0.99 | exercising      | by exercising the licensed rights ...200 creative commons attribution sharealike 4 0 international public license
cc-by-nd     | 0.99 | exercising      | by exercising the licensed rights ...200 creative commons attribution noderivatives 4 0 international public license
cc-by        | 0.99 | exercising      | by exercising the licensed rights ...200 creative commons attribution 4 0 international public license
confidential | 0.95 | disclose        | you shall not disclose such confidential information and shall use it only in accordance with the terms of the license agreement
eula         | 0.9  | decompile       | you may not reverse engineer decompile or disassemble the software
eula         | 0.9  | entity          | legal agreement between you either an individual or a single entity and
reserved     | 0.9  | rewritten       | this material may not be published broadcast rewritten or redistributed
reserved     | 0.9  | theft           | without permission is a theft of the author s intellectual property
""".strip().splitlines()]
